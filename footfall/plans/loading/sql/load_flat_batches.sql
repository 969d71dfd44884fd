SELECT load_id, count(*) AS rows_offered,
       count(*) FILTER (
           length(url) > 1024 OR length(country) > 3 OR length(device) > 16 OR length(created_at) > 32
           OR user_id NOT BETWEEN -2147483648 AND 2147483647 OR duration_ms NOT BETWEEN -2147483648 AND 2147483647
       ) AS bad_rows,
       if(bad_rows = 0, 'committed', 'rolled_back') AS outcome, if(bad_rows = 0, rows_offered, 0) AS rows_inserted
FROM pv_loads
GROUP BY load_id
