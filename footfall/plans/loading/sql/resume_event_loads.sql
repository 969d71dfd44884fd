SELECT load_id, count(*) AS rows_offered, if(bool_or(is_bad), 'rolled_back', 'committed') AS outcome,
       if(bool_or(is_bad), 0, count(*)) AS rows_stored
FROM ${checked_event_rows}
GROUP BY load_id
