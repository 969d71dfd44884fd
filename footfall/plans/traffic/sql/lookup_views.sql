SELECT * FROM pv_events WHERE created_at::DATE BETWEEN DATE '2025-09-15' AND DATE '2025-09-18'
