SELECT f.cliente_id, count(DISTINCT f.pedido_id) AS orders, count(*) AS lines,
       CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento,
       min(f.data_pedido) AS first_order, max(f.data_pedido) AS last_order,
       f.cliente_id IN (SELECT id FROM users) AS known
FROM fact_sales f WHERE f.cliente_id IS NOT NULL GROUP BY f.cliente_id
