-- Every cart paired with every order of its shopper that shares a product and follows within 7 days.
WITH placed AS (SELECT DISTINCT ON (order_id) order_id, userId, ordered_at, products FROM checkouts ORDER BY order_id),
order_items AS (
    SELECT DISTINCT order_id, userId, ordered_at, x.id AS pid
    FROM (SELECT order_id, userId, ordered_at, unnest(products) AS x FROM placed)
),
live AS (
    SELECT w.cart_id, w.userId, w.event_time, w.products, n.net_value
    FROM winners w JOIN events_net n ON w.event_id = n.event_id
    WHERE w.op = 'upsert' AND w.userId IS NOT NULL AND len(w.products) > 0
),
cart_items AS (
    SELECT DISTINCT cart_id, userId, event_time, x.id AS pid
    FROM (SELECT cart_id, userId, event_time, unnest(products) AS x FROM live)
),
pairs AS (
    SELECT c.cart_id, o.order_id, row_number() OVER (PARTITION BY c.cart_id ORDER BY o.ordered_at, o.order_id) AS place
    FROM cart_items c JOIN order_items o ON c.userId = o.userId AND c.pid = o.pid
    WHERE o.ordered_at >= c.event_time AND o.ordered_at < c.event_time + INTERVAL 7 DAY
)
SELECT l.cart_id, l.userId AS cliente_id, l.event_time AS changed_at, l.net_value AS valor, p.order_id,
       CASE WHEN p.order_id IS NOT NULL THEN 'ordered'
            WHEN (SELECT max(ordered_at) FROM checkouts) < l.event_time + INTERVAL 7 DAY THEN 'open'
            ELSE 'abandoned' END AS status
FROM live l LEFT JOIN pairs p ON l.cart_id = p.cart_id AND p.place = 1
