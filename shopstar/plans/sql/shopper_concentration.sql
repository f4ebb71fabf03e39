WITH per_user AS (
    SELECT userId, count(DISTINCT id) AS carts FROM carts WHERE userId IS NOT NULL GROUP BY userId
)
SELECT CAST(row_number() OVER (ORDER BY carts DESC, userId) AS INTEGER) AS posicao, userId AS user_id, carts,
       carts / (SELECT count(DISTINCT id) FROM carts) AS share
FROM per_user ORDER BY carts DESC, userId LIMIT 10
