WITH bm AS (
    SELECT DISTINCT cliente_id, strftime(data_pedido, '%Y-%m') AS ano_mes FROM fact_sales WHERE cliente_id IS NOT NULL
), firsts AS (
    SELECT cliente_id, min(ano_mes) AS first_month FROM bm GROUP BY cliente_id
)
SELECT bm.ano_mes, count(*) AS buyers, count(*) FILTER (WHERE bm.ano_mes > firsts.first_month) AS returning,
       round(10000.0 * (count(*) FILTER (WHERE bm.ano_mes > firsts.first_month)) / count(*)) / 100.0 AS rate
FROM bm JOIN firsts USING (cliente_id) GROUP BY bm.ano_mes ORDER BY bm.ano_mes
