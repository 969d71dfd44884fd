SELECT *,
       CASE WHEN amount_value = trunc(amount_value) THEN amount_value::HUGEINT::VARCHAR
            ELSE round(amount_value::DECIMAL(38, 6), 2)::VARCHAR END AS amount_text,
       CASE WHEN status IS NULL OR amount IS NULL THEN 'missing_field' WHEN status <> 'paid' THEN 'not_paid'
            WHEN amount_value > 0 THEN 'valid' WHEN amount_value <= 0 THEN 'not_positive'
            ELSE 'not_numeric' END AS verdict
FROM (SELECT *, ${amount_value} AS amount_value FROM shop_orders)
