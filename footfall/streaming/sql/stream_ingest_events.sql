SELECT row_id, user_id, url_text, country, name AS device_name, view_time AS created_at, duration_ms
FROM ${checked_event_rows}
JOIN site_pages ON site_pages.id = page_id
LEFT JOIN device_lookup ON device_lookup.id = device_id
WHERE NOT is_bad
