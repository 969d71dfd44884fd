SELECT pv.id, device,
       CASE WHEN device IS NOT NULL
            THEN coalesce(device_lookup.id, (SELECT id FROM device_lookup WHERE name = 'other')) END AS device_id,
       CASE WHEN device IS NULL THEN 'missing' WHEN name IS NULL THEN 'unknown' ELSE 'matched' END AS resolution
FROM pv LEFT JOIN device_lookup ON name = lower(device)
