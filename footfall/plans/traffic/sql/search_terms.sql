WITH searches AS (
    SELECT user_id,
           [piece[6:] FOR piece IN string_split(split_part(url[7:], '#', 1), '&') IF piece LIKE 'text=%'][1] AS raw
    FROM pv
    WHERE starts_with(url, '/find?')
), decoded AS (
    SELECT user_id, trim(regexp_replace(lower(try(url_decode(replace(raw, '+', ' ')))), ' +', ' ', 'g'), ' ') AS term
    FROM searches
    WHERE regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS unique_users
FROM decoded
WHERE term <> ''
GROUP BY term
