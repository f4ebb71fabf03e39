SELECT coalesce(CAST(sum(valor_liquido) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS faturamento_total,
       min(data_pedido) AS primeira_data, max(data_pedido) AS ultima_data
FROM fact_sales
