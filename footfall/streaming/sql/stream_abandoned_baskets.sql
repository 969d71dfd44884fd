SELECT id, user_id, country, created_at
FROM pv_events AS basket
WHERE user_id IS NOT NULL
  AND page_id IN (SELECT id FROM site_pages WHERE url_text = '/basket')
  AND NOT EXISTS (
      SELECT 1
      FROM pv_events AS payment
      WHERE payment.user_id = basket.user_id
        AND payment.page_id IN (SELECT id FROM site_pages WHERE url_text = '/pay')
        AND payment.created_at BETWEEN basket.created_at AND basket.created_at + INTERVAL 1800 SECOND
  )
