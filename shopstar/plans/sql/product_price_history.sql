SELECT product_id AS produto_id, update_id, preco, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, update_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, update_id) IS NULL AS is_current
FROM updates
