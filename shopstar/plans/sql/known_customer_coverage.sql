SELECT coalesce(f.cliente_id IN (SELECT id FROM users), false) AS customer_known,
       coalesce(f.produto_id IN (SELECT id FROM products), false) AS product_known,
       count(*) AS lines, count(DISTINCT f.pedido_id) AS orders, CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento
FROM fact_sales f GROUP BY ALL
