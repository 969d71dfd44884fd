WITH broken AS (
    SELECT row_id, load_id,
           CASE WHEN user_id NOT BETWEEN 0 AND 4294967295 THEN 'range' END AS user_id,
           CASE WHEN page_id IS NULL THEN 'not_null'
                WHEN page_id NOT BETWEEN 0 AND 4294967295 THEN 'range' END AS page_id,
           CASE WHEN country IS NULL THEN 'not_null' WHEN length(country) > 2 THEN 'length' END AS country,
           CASE WHEN device_id NOT BETWEEN 0 AND 255 THEN 'range' END AS device_id,
           CASE WHEN created_at IS NULL THEN 'not_null' WHEN ${real_time} IS NULL THEN 'time' END AS created_at,
           CASE WHEN duration_ms NOT BETWEEN 0 AND 4294967295 THEN 'range' END AS duration_ms
    FROM event_loads
)
SELECT * FROM broken UNPIVOT (rule FOR column_name IN (user_id, page_id, country, device_id, created_at, duration_ms))
