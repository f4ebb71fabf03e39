WITH state AS (
    SELECT cart_id AS id, userId, products FROM winners WHERE op = 'upsert'
    UNION ALL
    SELECT id, userId, products FROM (SELECT DISTINCT * FROM carts) c
    WHERE NOT EXISTS (SELECT 1 FROM cart_feed f WHERE f.cart_id = c.id)
),
l AS (SELECT id AS pedido_id, userId AS cliente_id, unnest(products) AS x FROM state),
a AS (
    SELECT pedido_id,
           DATE '2024-12-30' + CAST(least(floor(547 * sqrt(
               CAST(('0x' || substr(md5('42:' || CAST(pedido_id AS VARCHAR)), 1, 13)) AS BIGINT)
               / 4503599627370496.0)), 546) AS INTEGER) AS data_pedido,
           cliente_id, x.id AS produto_id, x.quantity AS quantidade, x.price AS preco_unit,
           x.discountPercentage AS desconto_pct, round_even(x.price * x.quantity * 100.0, 0) / 100.0 AS vb
    FROM l
),
b AS (SELECT *, round_even(vb * desconto_pct / 100.0 * 100.0, 0) / 100.0 AS vd FROM a)
SELECT pedido_id, data_pedido, cliente_id, produto_id, quantidade, preco_unit, desconto_pct,
       CAST(vb AS DECIMAL(18,2)) AS valor_bruto, CAST(vd AS DECIMAL(18,2)) AS valor_desconto,
       CAST(round_even((vb - vd) * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS valor_liquido
FROM b
