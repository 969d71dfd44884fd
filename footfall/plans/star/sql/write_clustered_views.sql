SELECT upper(country) AS country, created_at::DATE AS view_date, count(*) AS views,
       count(DISTINCT page_id) AS pages, count(DISTINCT user_id) AS known_users,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM pv_events
GROUP BY ALL
