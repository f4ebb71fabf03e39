SELECT pedido_id, cliente_id, min(data_pedido) AS data_pedido, count(*) AS lines, CAST(sum(quantidade) AS BIGINT) AS units,
       CAST(sum(valor_bruto) AS DECIMAL(18,2)) AS gross, CAST(sum(valor_desconto) AS DECIMAL(18,2)) AS discount,
       CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS net
FROM fact_sales GROUP BY pedido_id, cliente_id
