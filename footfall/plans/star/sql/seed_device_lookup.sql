SELECT id, name, false AS is_new FROM device_lookup
UNION ALL
SELECT id, name, true
FROM (VALUES (1, 'desktop'), (2, 'mobile'), (3, 'tablet'), (4, 'other')) AS standard(id, name)
WHERE id NOT IN (SELECT id FROM device_lookup) AND name NOT IN (SELECT name FROM device_lookup)
