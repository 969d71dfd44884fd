SELECT *
FROM pv_events
WHERE page_id IN (SELECT id FROM site_pages WHERE url_hash = md5('/basket'))
  AND created_at::DATE BETWEEN DATE '2025-09-15' AND DATE '2025-09-18'
