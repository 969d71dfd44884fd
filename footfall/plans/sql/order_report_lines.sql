-- The four lines of the order report. Quotients are worked out in whole millionths.
WITH quotients AS (
    SELECT unnest([2, 3, 4]) AS line_no, unnest(['Valid orders', 'Total paid', 'Avg amount']) AS label,
           unnest([valid_count, millionths, millionths]) AS dividend,
           unnest([1, 1000000, 1000000 * nullif(valid_count, 0)::HUGEINT]) AS divisor
    FROM (SELECT valid_count, replace(total_paid::VARCHAR, '.', '')::HUGEINT AS millionths FROM ${order_figures})
)
SELECT 1 AS line_no, 'Start report' AS line
UNION ALL
SELECT line_no, label || ': ' || CASE WHEN divisor IS NULL THEN 'N/A'
                                      WHEN dividend % divisor = 0 THEN (dividend // divisor)::VARCHAR
                                      ELSE (cents // 100) || '.' || lpad((cents % 100)::VARCHAR, 2, '0') END
FROM (SELECT *, (200 * dividend + divisor) // (2 * divisor) AS cents FROM quotients)
