SELECT id, created_at, ${real_time} AS view_time, strftime(view_time, '%Y-%m-%d %H:%M:%S') AS standard_text FROM pv
