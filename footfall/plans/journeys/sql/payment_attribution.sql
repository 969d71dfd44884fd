WITH trail AS (
    SELECT url_text, user_id,
           last_value(if(starts_with(url_text, '/item/'), page_id, NULL) IGNORE NULLS)
               OVER (PARTITION BY user_id, session_no ORDER BY view_no) AS item_id
    FROM ${session_views} LEFT JOIN site_pages ON site_pages.id = page_id
)
SELECT item_id AS page_id, items.url_text AS url, count(*) AS payments, count(DISTINCT user_id) AS paying_users
FROM trail LEFT JOIN site_pages items ON items.id = item_id
WHERE trail.url_text = '/pay'
GROUP BY ALL
