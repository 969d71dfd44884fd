SELECT site_pages.id AS page_id,
       count(*) FILTER (pv_events.created_at < TIMESTAMP '2025-09-15') AS views_deleted,
       count(*) FILTER (pv_events.created_at >= TIMESTAMP '2025-09-15') AS views_kept,
       views_kept = 0 AS page_deleted
FROM site_pages LEFT JOIN pv_events ON pv_events.page_id = site_pages.id
GROUP BY site_pages.id
