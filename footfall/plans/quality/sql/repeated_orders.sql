SELECT id, count(*) AS row_count, count(valid) AS valid_count, coalesce(sum(valid) - max(valid), 0) AS overcounted
FROM (
    SELECT id, ${amount_value} AS value, CASE WHEN status = 'paid' AND value > 0 THEN value END AS valid
    FROM shop_orders
)
GROUP BY id
HAVING count(id) > 1
