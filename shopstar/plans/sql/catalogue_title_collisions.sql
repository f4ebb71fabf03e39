SELECT title AS titulo, count(DISTINCT id) AS products, list_sort(list_distinct(list(id))) AS ids
FROM products WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) >= 2
