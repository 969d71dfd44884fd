SELECT * FROM pv_events
