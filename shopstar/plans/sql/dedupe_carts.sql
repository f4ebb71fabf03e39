SELECT DISTINCT * FROM carts
