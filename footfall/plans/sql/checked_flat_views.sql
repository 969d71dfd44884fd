-- Flat views with their typed time and the reasons why the star cannot hold them.
SELECT *, ${real_time} AS view_time,
       concat_ws(',', if(url IS NULL, 'url_null', NULL), if(country IS NULL, 'country_null', NULL),
                 if(length(country) > 2, 'country_long', NULL), if(view_time IS NULL, 'time_unreadable', NULL),
                 if(user_id < 0, 'user_negative', NULL), if(duration_ms < 0, 'duration_negative', NULL)) AS reasons
FROM pv
