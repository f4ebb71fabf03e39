SELECT w.cart_id, w.event_time AS deleted_at, w.cart_id IN (SELECT id FROM carts) AS in_snapshot,
       (SELECT e.net_value FROM events_net e WHERE e.cart_id = w.cart_id AND e.op = 'upsert'
        ORDER BY e.event_time DESC, e.event_id DESC LIMIT 1) AS last_net
FROM winners w WHERE w.op = 'delete'
