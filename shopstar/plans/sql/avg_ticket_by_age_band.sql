SELECT faixa_etaria, pedidos,
       round(CAST(net * 100 AS DOUBLE) / pedidos) / 100.0 AS ticket_medio
FROM (
    SELECT c.faixa_etaria, count(DISTINCT f.pedido_id) AS pedidos, sum(f.valor_liquido) AS net
    FROM fact_sales f JOIN dim_customers c ON f.cliente_id = c.cliente_id GROUP BY c.faixa_etaria
) ORDER BY ticket_medio DESC NULLS LAST
