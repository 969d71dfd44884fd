SELECT count(*) AS records, count(*) FILTER (is_malformed) AS malformed, count(valid) AS valid_orders,
       coalesce(sum(valid), 0) AS total_paid, coalesce(avg(valid), 0)::DOUBLE AS avg_amount
FROM (
    SELECT is_malformed, ${amount_value} AS value, CASE WHEN status = 'paid' AND value > 0 THEN value END AS valid
    FROM ${order_records}
)
