SELECT date_trunc('hour', created_at) AS hour_start, upper(country) AS country, count(*) AS views,
       count(*) - count(user_id) AS anonymous_views, count(DISTINCT user_id) AS known_users,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM pv_events
GROUP BY ALL
