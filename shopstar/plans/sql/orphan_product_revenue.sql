SELECT produto_id, count(*) AS lines, count(DISTINCT pedido_id) AS orders, CAST(sum(quantidade) AS BIGINT) AS unidades,
       CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS faturamento
FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = f.produto_id)
GROUP BY produto_id
