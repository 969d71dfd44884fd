WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS occurrences
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pv) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(occurrences) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length, first(value ORDER BY occurrences DESC, value) AS top_value,
       coalesce(max(occurrences), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE pv)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
