WITH RECURSIVE items AS (
    SELECT id FROM site_pages WHERE starts_with(url_text, '/item/')
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT user_id, unnest([from_page_id, to_page_id]) AS a, unnest([to_page_id, from_page_id]) AS b
        FROM ${moves}
    )
    WHERE a IN (FROM items) AND b IN (FROM items)
    GROUP BY a, b
    HAVING count(DISTINCT user_id) >= 3
), lowest(page_id, cluster_id) USING KEY (page_id) AS (
    SELECT id, id FROM items
    UNION ALL
    SELECT b, min(changed.cluster_id)
    FROM lowest AS changed
    JOIN links ON a = changed.page_id
    JOIN recurring.lowest AS known ON known.page_id = b AND changed.cluster_id < known.cluster_id
    GROUP BY b
)
SELECT page_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lowest
