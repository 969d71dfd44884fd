WITH offered AS (
    SELECT 'pv_loads' AS table_name, load_id,
           json_array(user_id, url, country, device, created_at, duration_ms)::VARCHAR AS content
    FROM pv_loads
    UNION ALL
    SELECT 'event_loads', load_id, json_array(user_id, page_id, country, device_id, created_at, duration_ms)::VARCHAR
    FROM event_loads
), loads AS (
    SELECT table_name, load_id, list(content ORDER BY content) AS contents FROM offered GROUP BY ALL
)
SELECT table_name, load_id, min(load_id) OVER (PARTITION BY table_name, contents) AS first_load_id,
       len(contents) AS rows_offered
FROM loads
QUALIFY load_id > first_load_id
