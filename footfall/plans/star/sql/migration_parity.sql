WITH urls AS (
    SELECT url, count(DISTINCT user_id) AS flat_users,
           count(DISTINCT coalesce(user_id::VARCHAR, 'anonymous')) FILTER (reasons = '') AS star_users,
           count(*) FILTER (reasons <> '') AS dropped_views
    FROM ${checked_flat_views}
    WHERE upper(country) = 'UA' AND view_time::DATE BETWEEN DATE '2025-09-15' AND DATE '2025-09-18'
    GROUP BY url
)
SELECT *, row_number() OVER (ORDER BY flat_users DESC, url NULLS LAST) AS flat_place,
       if(star_users > 0, row_number() OVER (ORDER BY star_users DESC, url NULLS LAST), NULL) AS star_place
FROM urls
