SELECT dia_semana, nome_dia, fim_de_semana, count(DISTINCT pedido_id) AS orders,
       CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS faturamento
FROM fact_cal GROUP BY dia_semana, nome_dia, fim_de_semana ORDER BY dia_semana
