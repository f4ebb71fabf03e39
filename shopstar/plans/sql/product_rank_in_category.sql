SELECT categoria, titulo, faturamento,
       CAST(rank() OVER (PARTITION BY categoria ORDER BY faturamento DESC NULLS LAST) AS INTEGER) AS posicao
FROM (
    SELECT p.produto_id, p.categoria, p.titulo, CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento
    FROM fact_sales f JOIN dim_products p ON f.produto_id = p.produto_id
    GROUP BY p.produto_id, p.categoria, p.titulo
) ORDER BY categoria, posicao
