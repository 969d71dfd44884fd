-- Waiting fact rows with their typed time, and whether they break a rule or lack their page.
SELECT *, ${real_time} AS view_time,
       (page_id IN (SELECT id FROM site_pages) AND length(country) <= 2 AND view_time IS NOT NULL
        AND coalesce(user_id, 0) BETWEEN 0 AND 4294967295
        AND coalesce(duration_ms, 0) BETWEEN 0 AND 4294967295
        AND coalesce(device_id, 0) BETWEEN 0 AND 255) IS NOT TRUE AS is_bad
FROM event_loads
