SELECT CASE grouping(ano, trimestre, mes) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       ano, trimestre, mes, count(DISTINCT pedido_id) AS orders, CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS faturamento
FROM fact_cal GROUP BY ROLLUP (ano, trimestre, mes)
