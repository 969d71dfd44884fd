SELECT flat.id, user_id,
       coalesce(site_pages.id, (SELECT coalesce(max(id), 0) FROM site_pages)
                               + dense_rank() OVER (PARTITION BY site_pages.id IS NULL ORDER BY url)) AS page_id,
       md5(url) AS url_hash, upper(country) AS country,
       CASE WHEN device IS NOT NULL
            THEN coalesce(device_lookup.id, (SELECT id FROM device_lookup WHERE name = 'other')) END AS device_id,
       view_time AS created_at, duration_ms
FROM ${checked_flat_views} AS flat
LEFT JOIN site_pages ON site_pages.url_hash = md5(url)
LEFT JOIN device_lookup ON name = lower(device)
WHERE reasons = ''
