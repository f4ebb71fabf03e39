SELECT id AS produto_id, title AS titulo, category AS categoria, brand AS marca, price AS preco,
       discountPercentage AS desconto_pct, rating AS avaliacao, stock AS estoque, availabilityStatus AS status_estoque
FROM products
