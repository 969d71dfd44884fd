SELECT row_id, load_id, page_id
FROM event_loads
WHERE page_id IS NOT NULL AND page_id NOT IN (SELECT id FROM site_pages)
