SELECT pv_events.id, user_id, url_text AS url, country, name AS device,
       strftime(pv_events.created_at, '%Y-%m-%d %H:%M:%S') AS created_at, duration_ms
FROM pv_events
JOIN site_pages ON site_pages.id = page_id
LEFT JOIN device_lookup ON device_lookup.id = device_id
