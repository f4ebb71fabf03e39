SELECT * FROM (
    SELECT l.*,
           CASE WHEN quantidade IS NULL THEN 'null_quantity'
                WHEN quantidade <= 0 THEN 'non_positive_quantity'
                WHEN preco_unit IS NULL THEN 'null_price'
                WHEN preco_unit < 0 THEN 'negative_price'
                WHEN desconto_pct IS NULL THEN 'null_discount'
                WHEN produto_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.produto_id) THEN 'unknown_product'
                WHEN cliente_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = l.cliente_id) THEN 'unknown_customer'
           END AS reason
    FROM lines l
) WHERE reason IS NOT NULL
