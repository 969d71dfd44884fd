WITH named AS (
    SELECT pv_events.*, url_text AS url FROM pv_events LEFT JOIN site_pages ON site_pages.id = page_id
)
SELECT id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS view_no, created_at, url
FROM named
WHERE user_id IN (SELECT user_id FROM named WHERE url = '/pay' AND created_at::DATE = DATE '2025-09-18')
  AND created_at::DATE BETWEEN DATE '2025-09-15' AND DATE '2025-09-18'
