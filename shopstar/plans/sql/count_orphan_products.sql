SELECT count(DISTINCT produto_id) AS orphan_products FROM lines l
WHERE produto_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.produto_id)
