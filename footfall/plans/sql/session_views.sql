-- Signed-in views with their position among the user's views and the number of their session.
SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY view_no)::BIGINT AS session_no
FROM (
    SELECT *, row_number() OVER by_user AS view_no,
           CASE WHEN created_at - lag(created_at) OVER by_user <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS opens
    FROM pv_events
    WHERE user_id IS NOT NULL
    WINDOW by_user AS (PARTITION BY user_id ORDER BY created_at, id)
)
