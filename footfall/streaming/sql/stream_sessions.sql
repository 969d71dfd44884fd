SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS views,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM ${session_views}
GROUP BY user_id, session_no
