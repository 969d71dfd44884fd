WITH aged AS (
    SELECT *, date_diff('second', created_at, max(created_at) OVER ()) // (10 * 86400) AS periods_back
    FROM pv_events
), users AS (
    SELECT periods_back, upper(country) AS country, page_id,
           count(DISTINCT user_id) + max((user_id IS NULL)::BIGINT) AS users
    FROM aged
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY periods_back, country ORDER BY users DESC, page_id) AS place
    FROM users
)
SELECT latest.country, latest.place::INT AS place, latest.page_id, url_text AS url, latest.users AS unique_users,
       coalesce(earlier.users, 0) AS previous_users, earlier.place AS previous_place
FROM placed AS latest
LEFT JOIN placed AS earlier
       ON earlier.periods_back = 1 AND earlier.country = latest.country AND earlier.page_id = latest.page_id
LEFT JOIN site_pages ON id = latest.page_id
WHERE latest.periods_back = 0 AND latest.place <= 5
