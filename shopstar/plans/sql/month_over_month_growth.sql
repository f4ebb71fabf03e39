SELECT m.ano_mes, m.faturamento, prev.faturamento AS anterior,
       CAST(m.faturamento - prev.faturamento AS DECIMAL(18,2)) AS variacao,
       round(10000.0 * CAST((m.faturamento - prev.faturamento) * 100 AS DOUBLE)
             / NULLIF(CAST(prev.faturamento * 100 AS DOUBLE), 0)) / 100.0 AS variacao_pct
FROM monthly m
LEFT JOIN monthly prev
  ON prev.ano_mes = strftime(CAST(m.ano_mes || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY m.ano_mes
