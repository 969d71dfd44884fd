WITH active AS (
    SELECT DISTINCT upper(country) AS country, user_id, created_at::DATE AS active_on FROM pv_events
), dated AS (
    SELECT *, min(active_on) OVER (PARTITION BY country, user_id) AS first_on FROM active
)
SELECT country, view_date,
       count(DISTINCT user_id) FILTER (active_on = view_date) AS users_1d,
       count(DISTINCT user_id) FILTER (view_date - active_on BETWEEN 0 AND 6) AS users_7d,
       count(DISTINCT user_id) FILTER (view_date - active_on BETWEEN 0 AND 27) AS users_28d,
       count(DISTINCT user_id) FILTER (first_on = view_date) AS new_users
FROM (SELECT *, unnest((SELECT list(DISTINCT active_on) FROM active)) AS view_date FROM dated)
GROUP BY country, view_date
