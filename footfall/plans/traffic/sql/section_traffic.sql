SELECT *, views / sum(views) OVER (PARTITION BY week_start) AS view_share
FROM (
    SELECT CASE WHEN url_text LIKE '/%' THEN lower(regexp_split_to_array(url_text, '[/?#]')[2]) END AS section,
           date_trunc('week', pv_events.created_at)::DATE AS week_start,
           count(*) AS views, count(DISTINCT page_id) AS pages, count(DISTINCT user_id) AS known_users
    FROM pv_events JOIN site_pages ON site_pages.id = page_id
    GROUP BY ALL
)
