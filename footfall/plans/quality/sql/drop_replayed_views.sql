SELECT *, count(*) OVER same_view AS copies
FROM pv
WINDOW same_view AS (PARTITION BY user_id, url, country, device, created_at, duration_ms)
QUALIFY id = min(id) OVER same_view
