SELECT p.categoria,
       CAST(sum(f.valor_liquido) FILTER (WHERE f.nome_dia = 'Seg') AS DECIMAL(18,2)) AS seg,
       CAST(sum(f.valor_liquido) FILTER (WHERE f.nome_dia = 'Ter') AS DECIMAL(18,2)) AS ter,
       CAST(sum(f.valor_liquido) FILTER (WHERE f.nome_dia = 'Qua') AS DECIMAL(18,2)) AS qua,
       CAST(sum(f.valor_liquido) FILTER (WHERE f.nome_dia = 'Qui') AS DECIMAL(18,2)) AS qui,
       CAST(sum(f.valor_liquido) FILTER (WHERE f.nome_dia = 'Sex') AS DECIMAL(18,2)) AS sex,
       CAST(sum(f.valor_liquido) FILTER (WHERE f.nome_dia = 'Sab') AS DECIMAL(18,2)) AS sab,
       CAST(sum(f.valor_liquido) FILTER (WHERE f.nome_dia = 'Dom') AS DECIMAL(18,2)) AS dom
FROM fact_cal f JOIN dim_products p ON f.produto_id = p.produto_id
GROUP BY p.categoria
