SELECT *, false AS is_new FROM site_pages
UNION ALL
SELECT row_number() OVER (ORDER BY url) + (SELECT coalesce(max(id), 0) FROM site_pages),
       md5(url), url, TIMESTAMP '2025-10-06 00:00:00', true
FROM (SELECT DISTINCT url FROM pv WHERE url IS NOT NULL)
WHERE md5(url) NOT IN (SELECT url_hash FROM site_pages)
