SELECT * FROM ${order_report_lines}
