WITH sessions AS (
    SELECT min(created_at) AS started_at, max(created_at) AS ended_at FROM ${session_views} GROUP BY user_id, session_no
),
hourly AS (
    SELECT *, unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
    FROM sessions
),
-- The count can only peak when an hour or a session starts.
moments AS (
    SELECT hour_start, count(*) AS sessions, count(*) FILTER (moment BETWEEN started_at AND ended_at) AS open_sessions
    FROM (SELECT DISTINCT hour_start, greatest(hour_start, started_at) AS moment FROM hourly)
    JOIN hourly USING (hour_start)
    GROUP BY hour_start, moment
)
SELECT hour_start, sessions, max(open_sessions) AS peak_sessions FROM moments GROUP BY ALL
