SELECT c.estado, count(DISTINCT f.cliente_id) AS customers, count(DISTINCT f.pedido_id) AS orders,
       CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento
FROM fact_sales f JOIN dim_customers c ON f.cliente_id = c.cliente_id GROUP BY c.estado
