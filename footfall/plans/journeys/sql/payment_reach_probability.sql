WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT page_id, count(*) AS views, page_id IN (SELECT id FROM site_pages WHERE url_text = '/pay') AS is_pay
    FROM pv_events
    WHERE user_id IS NOT NULL
    GROUP BY page_id
), chances AS MATERIALIZED (
    SELECT from_page_id, to_page_id, count(*) / views AS chance
    FROM ${moves} JOIN nodes ON page_id = from_page_id
    WHERE NOT is_pay
    GROUP BY from_page_id, to_page_id, views
), first_arrivals(steps, page_id, probability) AS (
    SELECT 0, page_id, 1::DOUBLE FROM nodes WHERE is_pay
    UNION ALL
    SELECT steps + 1, from_page_id, sum(chance * probability)
    FROM first_arrivals JOIN chances ON to_page_id = page_id
    WHERE steps < 10
    GROUP BY steps, from_page_id
)
SELECT page_id, coalesce(sum(probability), 0) AS probability
FROM nodes LEFT JOIN first_arrivals USING (page_id)
GROUP BY page_id
