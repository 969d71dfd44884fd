WITH users AS (
    SELECT upper(country) AS country, created_at::DATE AS view_date, page_id,
           count(DISTINCT user_id) + max((user_id IS NULL)::BIGINT) AS unique_users
    FROM pv_events
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY country, view_date ORDER BY unique_users DESC, page_id)::INT AS place
    FROM users
)
SELECT country, view_date, place, page_id, url_text AS url, unique_users
FROM placed LEFT JOIN site_pages ON id = page_id
WHERE place <= 5
