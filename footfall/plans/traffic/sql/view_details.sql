SELECT pv_events.id AS event_id, user_id, url_text, url_hash, country,
       (SELECT name FROM device_lookup WHERE device_lookup.id = device_id) AS device_name,
       pv_events.created_at AS event_time, duration_ms
FROM pv_events JOIN site_pages ON site_pages.id = page_id
ORDER BY event_time DESC, event_id
