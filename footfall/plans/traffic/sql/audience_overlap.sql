WITH largest AS (
    SELECT page_id, list(DISTINCT user_id) AS audience, count(DISTINCT user_id) AS users
    FROM pv_events
    WHERE user_id IS NOT NULL
    GROUP BY page_id
    ORDER BY users DESC, page_id
    LIMIT 50
)
SELECT a.page_id AS page_a, b.page_id AS page_b, a.users AS users_a, b.users AS users_b,
       len(list_intersect(a.audience, b.audience)) AS shared_users,
       shared_users / (a.users + b.users - shared_users) AS overlap
FROM largest AS a JOIN largest AS b ON a.page_id < b.page_id
