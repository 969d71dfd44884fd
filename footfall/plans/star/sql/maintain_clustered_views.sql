SELECT created_at::DATE AS view_date, upper(country) AS country, count(*) AS views, count(load_id) AS loaded_views,
       count(DISTINCT page_id) AS pages, count(DISTINCT user_id) AS known_users,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM (
    SELECT user_id, page_id, country, created_at, duration_ms, NULL::BIGINT AS load_id FROM pv_events
    UNION ALL SELECT user_id, page_id, country, view_time, duration_ms, load_id FROM ${good_event_rows}
)
GROUP BY ALL
