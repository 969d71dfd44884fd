-- The waiting fact rows of the loads that have no bad row.
SELECT * FROM ${checked_event_rows} QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY load_id)
