SELECT lower(url) AS folded_url, count(DISTINCT url) AS spellings,
       first(url ORDER BY url_views DESC, url) AS top_spelling,
       count(*) AS views, count(DISTINCT user_id) AS unique_users
FROM (SELECT *, count(*) OVER (PARTITION BY url) AS url_views FROM pv)
GROUP BY folded_url
HAVING spellings > 1
