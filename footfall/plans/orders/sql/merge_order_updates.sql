SELECT id, seq, user_name, TRY_CAST(${amount_value} AS DECIMAL(24, 6)) AS amount_value, status
FROM ${order_records}
WHERE id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id)
