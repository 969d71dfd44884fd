SELECT user_id, session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       arg_min(page_id, view_no) AS entry_page_id, arg_max(page_id, view_no) AS exit_page_id,
       count(*) AS views, count(DISTINCT page_id) AS pages,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM ${session_views}
GROUP BY user_id, session_no
