WITH w AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) AS rn
                   FROM updates) WHERE rn = 1
)
SELECT p.id AS produto_id, coalesce(w.preco, p.preco_num) AS preco,
       CASE WHEN coalesce(w.preco, p.preco_num) IS NULL THEN 'Desconhecido'
            WHEN coalesce(w.preco, p.preco_num) < 10 THEN 'Ate R$10'
            WHEN coalesce(w.preco, p.preco_num) < 50 THEN 'R$10-50'
            WHEN coalesce(w.preco, p.preco_num) < 200 THEN 'R$50-200'
            WHEN coalesce(w.preco, p.preco_num) < 1000 THEN 'R$200-1000' ELSE 'Acima de R$1000' END AS faixa_preco,
       coalesce(w.stock, p.stock) AS estoque, coalesce(w.discountPercentage, p.discountPercentage) AS desconto_pct,
       w.changed_at AS updated_at
FROM products_price p LEFT JOIN w ON w.product_id = p.id
