SELECT url, count(DISTINCT user_id) AS unique_users
FROM pv
WHERE upper(country) = 'UA'
  AND ${real_time} BETWEEN TIMESTAMP '2025-09-14 00:00:00' AND TIMESTAMP '2025-09-16 23:59:59'
GROUP BY url
ORDER BY unique_users DESC, url NULLS LAST
LIMIT 5
