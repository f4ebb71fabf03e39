SELECT CAST(len(products) AS INTEGER) AS lines_per_cart, count(*) AS carts,
       CAST(coalesce(sum(list_sum([coalesce(x.quantity, 0) for x in products])), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM carts) GROUP BY 1
