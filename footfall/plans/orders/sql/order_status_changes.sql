SELECT from_status, status AS to_status, count(*) AS changes, count(DISTINCT id) AS orders,
       coalesce(sum(${amount_value}), 0) AS total_amount
FROM (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY seq) AS from_status
    FROM ${order_records}
    WHERE id IS NOT NULL AND status IS NOT NULL
)
WHERE from_status IS DISTINCT FROM status
GROUP BY from_status, status
