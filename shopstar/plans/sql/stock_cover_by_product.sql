WITH last AS (SELECT max(data_pedido) AS l FROM fact_sales),
sold AS (
    SELECT produto_id, sum(quantidade) AS u FROM fact_sales, last
    WHERE data_pedido > l - INTERVAL 30 DAY AND quantidade > 0 GROUP BY produto_id
)
SELECT p.produto_id, p.titulo, p.estoque, CAST(coalesce(s.u, 0) AS BIGINT) AS unidades_30d,
       coalesce(s.u, 0) > p.estoque AS at_risk
FROM dim_products p LEFT JOIN sold s ON p.produto_id = s.produto_id
WHERE p.estoque IS NOT NULL
