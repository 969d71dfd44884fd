SELECT row_id, row_number() OVER (ORDER BY row_id) + (SELECT greatest(max(id), 0) FROM pv_events) AS id,
       user_id, page_id, country, device_id, view_time AS created_at, duration_ms
FROM ${good_event_rows}
