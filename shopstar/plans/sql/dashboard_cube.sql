-- Wide sales lines built from checkouts, grouped by every subset of the four dimensions.
WITH placed AS (SELECT DISTINCT ON (order_id) order_id, userId, ordered_at, products FROM checkouts ORDER BY order_id),
order_lines AS (
    SELECT order_id AS pedido_id, userId AS cliente_id, strftime(ordered_at, '%Y-%m') AS ano_mes, unnest(products) AS x FROM placed
),
order_gross AS (
    SELECT pedido_id, cliente_id, ano_mes, x.id AS produto_id, x.quantity AS quantidade, x.discountPercentage AS pct,
           round_even(x.price * x.quantity * 100.0, 0) / 100.0 AS gross
    FROM order_lines
),
wide_orders AS (
    SELECT g.pedido_id, g.cliente_id, g.ano_mes, p.categoria, c.estado, c.faixa_etaria, g.quantidade,
           CAST(round_even((gross - round_even(gross * pct / 100.0 * 100.0, 0) / 100.0) * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS net
    FROM order_gross g LEFT JOIN dim_products p ON g.produto_id = p.produto_id LEFT JOIN dim_customers c ON g.cliente_id = c.cliente_id
),
totals AS (
    SELECT concat_ws(',', CASE WHEN grouping(ano_mes) = 0 THEN 'ano_mes' END, CASE WHEN grouping(categoria) = 0 THEN 'categoria' END,
                     CASE WHEN grouping(estado) = 0 THEN 'estado' END, CASE WHEN grouping(faixa_etaria) = 0 THEN 'faixa_etaria' END) AS grouped_by,
           ano_mes, categoria, estado, faixa_etaria, count(DISTINCT pedido_id) AS pedidos, count(DISTINCT cliente_id) AS clientes,
           CAST(sum(quantidade) AS BIGINT) AS unidades, CAST(sum(net) AS DECIMAL(18,2)) AS faturamento
    FROM wide_orders GROUP BY CUBE (ano_mes, categoria, estado, faixa_etaria)
)
SELECT *, round(CAST(faturamento * 100 AS DOUBLE) / pedidos) / 100 AS ticket_medio FROM totals
