WITH events AS (SELECT DISTINCT ON (event_id) * FROM cart_feed ORDER BY event_id),
l AS (
    SELECT event_id, event_time, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS position,
           unnest(products) AS x
    FROM events WHERE op = 'upsert'
),
lines AS (SELECT event_id, event_time, position, x.id AS produto_id, x.price AS preco_unit FROM l)
SELECT event_id, position, produto_id, preco_unit,
       (SELECT u.update_id FROM updates u WHERE u.product_id = lines.produto_id AND u.changed_at <= lines.event_time
        ORDER BY u.changed_at DESC, u.update_id DESC LIMIT 1) AS update_id,
       (SELECT u.preco FROM updates u WHERE u.product_id = lines.produto_id AND u.changed_at <= lines.event_time
        ORDER BY u.changed_at DESC, u.update_id DESC LIMIT 1) AS preco_vigente
FROM lines
