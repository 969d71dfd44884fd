-- The text column created_at as a time, or null.
CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
      AND created_at NOT LIKE '0000%'
     THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END
