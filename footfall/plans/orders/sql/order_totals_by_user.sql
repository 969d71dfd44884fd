SELECT user_name, count(*) AS order_count, count(valid) AS valid_count, coalesce(sum(valid), 0) AS total_paid,
       coalesce(avg(valid), 0)::DOUBLE AS avg_amount,
       coalesce(sum(valid)::DOUBLE / sum(sum(valid)) OVER (), 0) AS paid_share
FROM (
    SELECT user_name, ${amount_value} AS value, CASE WHEN status = 'paid' AND value > 0 THEN value END AS valid
    FROM shop_orders
)
GROUP BY user_name
