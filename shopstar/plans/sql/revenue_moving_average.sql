SELECT ano_mes, faturamento,
       round(CAST(sum(faturamento) OVER w * 100 AS DOUBLE) / NULLIF(count(faturamento) OVER w, 0)) / 100.0 AS media_movel_3m
FROM monthly
WINDOW w AS (ORDER BY ano_mes ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY ano_mes
