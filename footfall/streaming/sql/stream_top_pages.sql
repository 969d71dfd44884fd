WITH users AS (
    SELECT upper(country) AS country, page_id, count(DISTINCT user_id) + max((user_id IS NULL)::BIGINT) AS unique_users
    FROM pv_events
    GROUP BY ALL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY unique_users DESC, page_id)::INT AS place,
       page_id, url_text AS url, unique_users
FROM users LEFT JOIN site_pages ON id = page_id
QUALIFY place <= 5
