SELECT * EXCLUDE (view_time) FROM ${checked_flat_views} WHERE reasons <> ''
