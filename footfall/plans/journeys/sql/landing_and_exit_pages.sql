WITH trails AS (
    SELECT list(page_id ORDER BY view_no) AS trail FROM ${session_views} GROUP BY user_id, session_no
), visits AS (
    SELECT unnest(list_distinct(trail)) AS page_id, trail[1] AS first_page, trail[-1] AS last_page, len(trail) AS views
    FROM trails
)
SELECT page_id, url_text AS url, count(*) AS sessions,
       count(*) FILTER (page_id = first_page) AS entries, count(*) FILTER (page_id = last_page) AS exits,
       count(*) FILTER (views = 1) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
FROM visits LEFT JOIN site_pages ON id = page_id
GROUP BY page_id, url_text
