WITH pv_events AS (SELECT * FROM imported_events), site_pages AS (SELECT * FROM imported_pages)
SELECT * FROM ${star_findings}
