WITH l AS (
    SELECT cart_id AS pedido_id, CAST(event_time AS DATE) AS data_pedido, userId AS cliente_id, unnest(products) AS x
    FROM winners WHERE op = 'upsert'
),
a AS (
    SELECT pedido_id, data_pedido, cliente_id, x.id AS produto_id, x.quantity AS quantidade, x.price AS preco_unit,
           x.discountPercentage AS desconto_pct, round_even(x.price * x.quantity * 100.0, 0) / 100.0 AS vb
    FROM l
),
b AS (SELECT *, round_even(vb * desconto_pct / 100.0 * 100.0, 0) / 100.0 AS vd FROM a)
SELECT pedido_id, data_pedido, cliente_id, produto_id, quantidade, preco_unit, desconto_pct,
       CAST(vb AS DECIMAL(18,2)) AS valor_bruto, CAST(vd AS DECIMAL(18,2)) AS valor_desconto,
       CAST(round_even((vb - vd) * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS valor_liquido
FROM b
