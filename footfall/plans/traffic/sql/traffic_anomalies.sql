WITH hours AS (
    SELECT DISTINCT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT created_at::DATE::TIMESTAMP AS midnight FROM pv_events)
), counts AS (
    SELECT upper(country) AS country, date_trunc('hour', created_at) AS hour_start, count(*) AS views
    FROM pv_events
    GROUP BY ALL
), grid AS (
    SELECT country, hour_start, coalesce(views, 0) AS views
    FROM (
        SELECT country, unnest((SELECT list(hour_start) FROM hours)) AS hour_start
        FROM (SELECT DISTINCT country FROM counts)
    ) LEFT JOIN counts USING (country, hour_start)
), centred AS (
    SELECT *, median(views) OVER (PARTITION BY country, hour(hour_start)) AS typical FROM grid
), scaled AS (
    SELECT *, median(abs(views - typical)) OVER (PARTITION BY country, hour(hour_start)) AS spread FROM centred
)
SELECT *, (views - typical) / greatest(1, 1.4826 * spread) AS score, abs(score) > 3.5 AS is_anomaly
FROM scaled
