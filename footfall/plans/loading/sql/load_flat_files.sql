SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, f[2] AS url, f[3] AS country, f[4] AS device, f[5] AS created_at,
       TRY_CAST(f[6] AS BIGINT) AS duration_ms
FROM (
    SELECT [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS f
    FROM pv_lines
    WHERE regexp_full_match(line, '(\\N|-?\d+)\t[^\t]*\t[^\t]{0,3}\t[^\t]{0,16}\t[^\t]{0,32}\t(\\N|-?\d+)')
)
WHERE coalesce(length(f[2]), 0) <= 1024
  AND TRY_CAST(coalesce(f[1], '0') AS INTEGER) IS NOT NULL
  AND TRY_CAST(coalesce(f[6], '0') AS INTEGER) IS NOT NULL
