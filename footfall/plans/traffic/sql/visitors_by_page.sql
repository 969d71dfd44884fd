SELECT page_id, count(DISTINCT user_id) + max((user_id IS NULL)::BIGINT) AS visitors,
       count(DISTINCT user_id) AS known_users
FROM pv_events
GROUP BY page_id
