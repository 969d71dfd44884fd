WITH spelled AS (
    SELECT id AS page_id, split_part(lower(url_text), '#', 1) AS address,
           rtrim(if(starts_with(address, '/find?'), address, split_part(address, '?', 1)), ' /') AS plain_url
    FROM site_pages
),
fates AS (SELECT page_id, min(page_id) OVER (PARTITION BY plain_url) AS kept_page_id FROM spelled),
moved AS (SELECT page_id AS source, kept_page_id AS target, user_id FROM pv_events JOIN fates USING (page_id))
SELECT *, (SELECT count(*) FROM moved WHERE source = page_id) AS views_before,
       (SELECT count(*) FROM moved WHERE target = page_id) AS views_after,
       (SELECT count(DISTINCT user_id) FROM moved WHERE target = page_id) AS known_users_after
FROM fates
