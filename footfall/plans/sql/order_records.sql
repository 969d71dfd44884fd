-- The feed's top-level values, each null unless it has the right JSON type.
SELECT seq, record IS NULL AS is_malformed,
       CASE WHEN json_type(record, 'id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(record ->> 'id' AS BIGINT) END AS id,
       CASE WHEN json_type(record, 'user') = 'VARCHAR' THEN record ->> 'user' END AS user_name,
       CASE WHEN json_type(record, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
            THEN record ->> 'amount' END AS amount,
       CASE WHEN json_type(record, 'status') = 'VARCHAR' THEN record ->> 'status' END AS status
FROM (SELECT seq, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS record FROM order_feed)
