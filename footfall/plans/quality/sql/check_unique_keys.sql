SELECT key_name, key_value, count(*) AS row_count
FROM (
    SELECT 'page_id' AS key_name, id::VARCHAR AS key_value FROM site_pages
    UNION ALL SELECT 'page_id', page_id::VARCHAR FROM page_offers
    UNION ALL SELECT 'url_hash', url_hash FROM site_pages
    UNION ALL SELECT 'url_hash', md5(url_text) FROM page_offers
    UNION ALL SELECT 'order_id', id::VARCHAR FROM shop_orders
)
GROUP BY key_name, key_value
HAVING count(key_value) > 1
