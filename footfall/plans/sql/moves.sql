-- Pairs of consecutive views within a session.
SELECT user_id, page_id AS from_page_id,
       lead(page_id) OVER (PARTITION BY user_id, session_no ORDER BY view_no) AS to_page_id
FROM ${session_views}
QUALIFY to_page_id IS NOT NULL
