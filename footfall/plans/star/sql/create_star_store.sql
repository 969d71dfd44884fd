SELECT 'site_pages' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       count(*) - count(created_at) AS null_cells
FROM site_pages
UNION ALL
SELECT 'device_lookup', count(*), min(id), max(id), 0 FROM device_lookup
UNION ALL
SELECT 'pv_events', count(*), min(id), max(id), 3 * count(*) - count(user_id) - count(device_id) - count(duration_ms)
FROM pv_events
WHERE page_id IN (SELECT id FROM site_pages)
