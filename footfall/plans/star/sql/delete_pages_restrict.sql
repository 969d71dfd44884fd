SELECT request_id, count(DISTINCT id) AS pages_found,
       count(DISTINCT id) FILTER (id IN (SELECT page_id FROM pv_events)) AS pages_blocked,
       if(pages_blocked = 0, 'done', 'refused') AS outcome, if(pages_blocked = 0, pages_found, 0) AS pages_deleted
FROM page_deletes LEFT JOIN site_pages ON id = page_id
GROUP BY request_id
