SELECT grouping(country, device_name, view_date)::INT AS rolled_up, country, device_name, view_date,
       count(*) AS views, count(DISTINCT user_id) AS known_users, avg(duration_ms) AS avg_duration_ms
FROM (
    SELECT upper(country) AS country, name AS device_name, created_at::DATE AS view_date, user_id, duration_ms
    FROM pv_events LEFT JOIN device_lookup ON device_lookup.id = device_id
)
GROUP BY CUBE (country, device_name, view_date)
HAVING count(*) > 0
