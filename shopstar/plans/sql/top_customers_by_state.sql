SELECT estado, posicao, cliente_id, nome_completo, faturamento FROM (
    SELECT estado, cliente_id, nome_completo, faturamento,
           CAST(row_number() OVER (PARTITION BY estado ORDER BY faturamento DESC NULLS LAST, cliente_id) AS INTEGER) AS posicao
    FROM (
        SELECT c.estado, f.cliente_id, min(c.nome_completo) AS nome_completo,
               CAST(sum(f.valor_liquido) AS DECIMAL(18,2)) AS faturamento
        FROM fact_sales f JOIN dim_customers c ON f.cliente_id = c.cliente_id
        GROUP BY c.estado, f.cliente_id
    )
) WHERE posicao <= 3
