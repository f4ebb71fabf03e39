SELECT f.pedido_id, f.cliente_id, CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS valor_pedido
FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.cliente_id = f.cliente_id)
GROUP BY f.pedido_id, f.cliente_id
ORDER BY valor_pedido DESC NULLS LAST
