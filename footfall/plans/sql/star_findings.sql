-- The rows of pv_events, site_pages and device_lookup that break each constraint of the star.
WITH events AS (SELECT *, count(id) OVER (PARTITION BY id) AS same_id FROM pv_events),
pages AS (
    SELECT *, count(id) OVER (PARTITION BY id) AS same_id, count(url_hash) OVER (PARTITION BY url_hash) AS same_hash
    FROM site_pages
),
devices AS (
    SELECT *, count(id) OVER (PARTITION BY id) AS same_id, count(name) OVER (PARTITION BY name) AS same_name
    FROM device_lookup
)
SELECT * FROM (VALUES
    ('pv_events', 'id', 'not_null', (SELECT count(*) FROM events WHERE id IS NULL)),
    ('pv_events', 'id', 'unique', (SELECT count(*) FROM events WHERE same_id > 1)),
    ('pv_events', 'user_id', 'range', (SELECT count(*) FROM events WHERE user_id NOT BETWEEN 0 AND 4294967295)),
    ('pv_events', 'page_id', 'not_null', (SELECT count(*) FROM events WHERE page_id IS NULL)),
    ('pv_events', 'page_id', 'range', (SELECT count(*) FROM events WHERE page_id NOT BETWEEN 0 AND 4294967295)),
    ('pv_events', 'page_id', 'foreign_key', (SELECT count(page_id) FROM events ANTI JOIN pages ON page_id = pages.id)),
    ('pv_events', 'country', 'not_null', (SELECT count(*) FROM events WHERE country IS NULL)),
    ('pv_events', 'country', 'length', (SELECT count(*) FROM events WHERE length(country) > 2)),
    ('pv_events', 'device_id', 'range', (SELECT count(*) FROM events WHERE device_id NOT BETWEEN 0 AND 255)),
    ('pv_events', 'created_at', 'not_null', (SELECT count(*) FROM events WHERE created_at IS NULL)),
    ('pv_events', 'duration_ms', 'range', (SELECT count(*) FROM events WHERE duration_ms NOT BETWEEN 0 AND 4294967295)),
    ('site_pages', 'id', 'not_null', (SELECT count(*) FROM pages WHERE id IS NULL)),
    ('site_pages', 'id', 'range', (SELECT count(*) FROM pages WHERE id NOT BETWEEN 0 AND 4294967295)),
    ('site_pages', 'id', 'unique', (SELECT count(*) FROM pages WHERE same_id > 1)),
    ('site_pages', 'url_hash', 'not_null', (SELECT count(*) FROM pages WHERE url_hash IS NULL)),
    ('site_pages', 'url_hash', 'hash_of_url', (SELECT count(*) FROM pages WHERE url_hash <> md5(url_text))),
    ('site_pages', 'url_hash', 'unique', (SELECT count(*) FROM pages WHERE same_hash > 1)),
    ('site_pages', 'url_text', 'not_null', (SELECT count(*) FROM pages WHERE url_text IS NULL)),
    ('site_pages', 'url_text', 'length', (SELECT count(*) FROM pages WHERE length(url_text) > 1024)),
    ('device_lookup', 'id', 'not_null', (SELECT count(*) FROM devices WHERE id IS NULL)),
    ('device_lookup', 'id', 'range', (SELECT count(*) FROM devices WHERE id NOT BETWEEN 0 AND 255)),
    ('device_lookup', 'id', 'unique', (SELECT count(*) FROM devices WHERE same_id > 1)),
    ('device_lookup', 'name', 'not_null', (SELECT count(*) FROM devices WHERE name IS NULL)),
    ('device_lookup', 'name', 'length', (SELECT count(*) FROM devices WHERE length(name) > 32)),
    ('device_lookup', 'name', 'unique', (SELECT count(*) FROM devices WHERE same_name > 1))
) findings(table_name, column_name, rule, broken_rows)
