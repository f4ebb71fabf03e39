SELECT f.*, p.titulo, p.categoria, p.marca, p.preco, p.faixa_preco, p.avaliacao, p.estoque, p.status_estoque,
       c.nome_completo, c.idade, c.faixa_etaria, c.genero, c.cidade, c.estado, c.pais, c.empresa, c.departamento, c.cargo,
       k.ano, k.mes, k.nome_mes, k.ano_mes, k.trimestre, k.dia_semana, k.nome_dia, k.fim_de_semana
FROM fact_sales f
LEFT JOIN dim_products p ON f.produto_id = p.produto_id
LEFT JOIN dim_customers c ON f.cliente_id = c.cliente_id
LEFT JOIN dim_calendar k ON k.data = f.data_pedido
