SELECT page_id, views, timed_views, avg_ms,
       durations[(50 * timed_views + 99) // 100] AS p50_ms,
       durations[(95 * timed_views + 99) // 100] AS p95_ms,
       durations[timed_views] AS max_ms
FROM (
    SELECT page_id, count(*) AS views, count(duration_ms) AS timed_views, avg(duration_ms) AS avg_ms,
           list(duration_ms ORDER BY duration_ms NULLS LAST) AS durations
    FROM pv_events
    GROUP BY page_id
)
