SELECT url, count(*) AS views, count(DISTINCT user_id) AS unique_users FROM pv GROUP BY url
