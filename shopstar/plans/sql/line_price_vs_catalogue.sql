SELECT * FROM (
    SELECT l.pedido_id, l.produto_id, l.preco_unit, p.preco, l.preco_unit / p.preco AS ratio
    FROM lines l JOIN dim_products p ON l.produto_id = p.produto_id
    WHERE l.preco_unit IS NOT NULL AND p.preco IS NOT NULL AND p.preco > 0
) WHERE ratio < 0.5 OR ratio > 1.5
