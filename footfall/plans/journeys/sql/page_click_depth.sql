WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT from_page_id, to_page_id FROM ${moves}
), reached(page_id, depth) USING KEY (page_id) AS (
    SELECT id, 0 FROM site_pages WHERE url_text = '/'
    UNION ALL
    SELECT DISTINCT to_page_id, depth + 1
    FROM reached JOIN links ON from_page_id = page_id
    WHERE to_page_id NOT IN (SELECT page_id FROM recurring.reached)
)
SELECT id AS page_id, depth FROM site_pages LEFT JOIN reached ON reached.page_id = id
