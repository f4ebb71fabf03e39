SELECT cart_id AS id, userId, products, 'feed' AS source, event_id AS last_event_id FROM winners WHERE op = 'upsert'
UNION ALL
SELECT id, userId, products, 'snapshot', CAST(NULL AS BIGINT)
FROM (SELECT DISTINCT * FROM carts) c WHERE NOT EXISTS (SELECT 1 FROM cart_feed f WHERE f.cart_id = c.id)
