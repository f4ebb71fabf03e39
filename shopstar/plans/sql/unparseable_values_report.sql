SELECT 'products' AS "table", id, 'price' AS "column", price AS value FROM products_parsed
WHERE price IS NOT NULL AND preco_num IS NULL
UNION ALL
SELECT 'users', id, 'age', age FROM users_parsed WHERE age IS NOT NULL AND idade_num IS NULL
