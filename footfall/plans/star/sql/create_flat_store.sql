SELECT * FROM pv
