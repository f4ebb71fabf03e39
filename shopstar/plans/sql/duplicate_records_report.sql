SELECT 'products' AS "table", count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM products GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS identical_repeats,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM products) GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
FROM products
UNION ALL
SELECT 'users', count(*), count(DISTINCT id),
       (SELECT count(*) FROM (SELECT id FROM users GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)),
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM users) GROUP BY id HAVING count(*) > 1))
FROM users
UNION ALL
SELECT 'carts', count(*), count(DISTINCT id),
       (SELECT count(*) FROM (SELECT id FROM carts GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM carts)),
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM carts) GROUP BY id HAVING count(*) > 1))
FROM carts
