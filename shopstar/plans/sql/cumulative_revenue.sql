SELECT ano_mes, faturamento,
       CAST(sum(faturamento) OVER (ORDER BY ano_mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS acumulado
FROM monthly ORDER BY ano_mes
