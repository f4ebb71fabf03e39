SELECT categoria, gross, discount, net,
       round(10000.0 * CAST(discount * 100 AS DOUBLE) / NULLIF(CAST(gross * 100 AS DOUBLE), 0)) / 100.0 AS discount_rate
FROM (
    SELECT p.categoria, CAST(sum(f.valor_bruto) AS DECIMAL(18,2)) AS gross,
           CAST(sum(f.valor_desconto) AS DECIMAL(18,2)) AS discount, CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS net
    FROM fact_sales f JOIN dim_products p ON f.produto_id = p.produto_id GROUP BY p.categoria
)
