WITH trails AS (
    SELECT upper(arg_min(country, view_no)) AS country,
           string_agg(CASE WHEN starts_with(url_text, '/item/') THEN 'i' WHEN url_text = '/basket' THEN 'b'
                           WHEN url_text = '/pay' THEN 'p' ELSE '-' END, '' ORDER BY view_no) AS trail
    FROM ${session_views} LEFT JOIN site_pages ON site_pages.id = page_id
    GROUP BY user_id, session_no
)
SELECT country, count(*) AS sessions, count(*) FILTER (regexp_matches(trail, 'i')) AS reached_item,
       count(*) FILTER (regexp_matches(trail, 'i.*b')) AS reached_basket,
       count(*) FILTER (regexp_matches(trail, 'i.*b.*p')) AS reached_pay
FROM trails
GROUP BY country
