-- The figures of the validated and of the net report.
SELECT count(*) AS input_count, count(*) FILTER (paid > 0) AS valid_count,
       coalesce(sum(paid) FILTER (paid > 0), 0) AS total_paid,
       coalesce(avg(paid) FILTER (paid > 0), 0)::DOUBLE AS avg_amount,
       coalesce(sum(paid), 0) AS net_paid_total, coalesce(-sum(paid) FILTER (paid < 0), 0) AS difference
FROM (SELECT CASE WHEN status = 'paid' THEN ${amount_value} END AS paid FROM shop_orders)
