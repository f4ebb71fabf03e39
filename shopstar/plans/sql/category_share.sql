SELECT categoria, faturamento,
       round(10000.0 * CAST(faturamento * 100 AS DOUBLE) / NULLIF(CAST(sum(faturamento) OVER () * 100 AS DOUBLE), 0)) / 100.0 AS pct_do_total
FROM (
    SELECT p.categoria, CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento
    FROM fact_sales f JOIN dim_products p ON f.produto_id = p.produto_id GROUP BY p.categoria
) ORDER BY faturamento DESC NULLS LAST
