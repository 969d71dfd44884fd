WITH arrivals AS (SELECT created_at, (row_number() OVER (ORDER BY id) - 1) // 31 AS block FROM pv_events),
medians AS (SELECT block + 1 AS block, quantile_disc(created_at, 0.5) AS middle FROM arrivals GROUP BY ALL),
clocks AS (SELECT block, max(middle) OVER (ORDER BY block) AS clock FROM medians)
SELECT created_at::DATE AS view_date, count(*) AS views, count(*) FILTER (delay > 60) AS over_a_minute,
       count(*) FILTER (delay > 3600) AS over_an_hour, count(*) FILTER (delay > 86400) AS over_a_day,
       max(delay) AS max_delay_seconds
FROM (
    SELECT created_at, greatest(date_diff('second', created_at, clock), 0) AS delay
    FROM arrivals LEFT JOIN clocks USING (block)
)
GROUP BY view_date
