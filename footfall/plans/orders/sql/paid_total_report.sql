SELECT net_paid_total AS total_paid, 'Total paid = ' || rtrim(rtrim(net_paid_total::VARCHAR, '0'), '.') AS line
FROM ${order_figures}
