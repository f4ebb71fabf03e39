SELECT
    (SELECT count(*) FROM lines WHERE quantidade <= 0) AS invalid_quantity,
    (SELECT count(*) FROM lines WHERE preco_unit < 0) AS negative_price,
    (SELECT count(DISTINCT cliente_id) FROM lines l
      WHERE cliente_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = l.cliente_id)) AS orphan_customers,
    (SELECT count(DISTINCT produto_id) FROM lines l
      WHERE produto_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.produto_id)) AS orphan_products
