WITH winners AS (
    SELECT page_id, count(DISTINCT user_id) + max((user_id IS NULL)::BIGINT) AS unique_users
    FROM pv_events
    WHERE upper(country) = 'UA' AND created_at::DATE BETWEEN DATE '2025-09-15' AND DATE '2025-09-18'
    GROUP BY page_id
    QUALIFY row_number() OVER (ORDER BY unique_users DESC, page_id) <= 5
)
SELECT page_id, url_text AS url, unique_users
FROM winners JOIN site_pages ON id = page_id
ORDER BY unique_users DESC, page_id
