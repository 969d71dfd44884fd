WITH stored AS (
    SELECT user_id, page_id, country, created_at FROM pv_events WHERE page_id IN (SELECT id FROM site_pages)
),
staged AS (
    SELECT 'before' AS stage, * FROM stored
    UNION ALL SELECT 'after', * FROM stored
    UNION ALL SELECT 'after', user_id, page_id, country, view_time FROM ${good_event_rows}
),
counts AS (
    SELECT stage, page_id, count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS unique_users, count(*) AS views
    FROM staged
    WHERE upper(country) = 'UA' AND created_at::DATE BETWEEN '2025-09-15' AND '2025-09-18'
    GROUP BY ALL
)
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY unique_users DESC, page_id)::INT AS place, page_id,
       url_text AS url, unique_users, views, (SELECT count(*) FROM staged WHERE stage = counts.stage) AS stored_views
FROM counts JOIN site_pages ON id = page_id
QUALIFY place <= 5
