SELECT from_page_id, to_page_id, count(*) AS moves, count(DISTINCT user_id) AS unique_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page_id) AS move_share
FROM ${moves}
GROUP BY from_page_id, to_page_id
