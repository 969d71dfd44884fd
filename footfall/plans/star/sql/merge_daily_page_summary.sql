SELECT created_at::DATE AS view_date, upper(country) AS country, page_id, count(*) AS views,
       count(DISTINCT user_id) + max((user_id IS NULL)::BIGINT) AS unique_users,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM pv_events
GROUP BY ALL
