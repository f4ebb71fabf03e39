SELECT titulo, categoria, faturamento, unidades FROM (
    SELECT p.produto_id, p.titulo, p.categoria, CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento,
           CAST(sum(f.quantidade) AS BIGINT) AS unidades
    FROM fact_sales f JOIN dim_products p ON f.produto_id = p.produto_id
    GROUP BY p.produto_id, p.titulo, p.categoria
) ORDER BY faturamento DESC NULLS LAST, produto_id LIMIT 10
