SELECT p.marca, count(DISTINCT f.produto_id) AS products, CAST(sum(f.quantidade) AS BIGINT) AS unidades,
       CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento
FROM fact_sales f JOIN dim_products p ON f.produto_id = p.produto_id
GROUP BY p.marca
