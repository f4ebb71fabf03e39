WITH clv AS (
    SELECT f.cliente_id, count(DISTINCT f.pedido_id) AS orders, CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento,
           max(f.data_pedido) AS last_order
    FROM fact_sales f WHERE f.cliente_id IN (SELECT id FROM users) GROUP BY f.cliente_id
),
base AS (
    SELECT cliente_id, CAST(date_diff('day', last_order, (SELECT max(data_pedido) FROM fact_sales)) AS INTEGER) AS recency,
           orders AS frequency, faturamento AS monetary
    FROM clv WHERE faturamento IS NOT NULL
),
n AS (SELECT count(*) AS n FROM base)
SELECT cliente_id, recency, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM base, n
