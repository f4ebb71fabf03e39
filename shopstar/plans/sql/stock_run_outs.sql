-- Each stock setting with the sales while it holds.
WITH settings AS (
    SELECT update_id, product_id, stock, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, update_id) AS valid_to
    FROM updates WHERE stock IS NOT NULL
),
lines AS (
    SELECT ordered_at, unnest(products) AS line FROM (SELECT DISTINCT ON (order_id) * FROM checkouts ORDER BY order_id)
),
sales AS (
    SELECT s.update_id, s.stock, l.ordered_at, l.line.quantity AS units,
           sum(l.line.quantity) OVER (PARTITION BY s.update_id ORDER BY l.ordered_at) AS sold_by_then
    FROM settings s JOIN lines l ON l.line.id = s.product_id AND l.ordered_at >= s.valid_from
                                AND (s.valid_to IS NULL OR l.ordered_at < s.valid_to)
    WHERE l.line.quantity > 0
),
totals AS (
    SELECT update_id, sum(units) AS units, min(ordered_at) FILTER (WHERE sold_by_then >= stock) AS sold_out_at
    FROM sales GROUP BY update_id
)
SELECT update_id, product_id AS produto_id, stock AS estoque, valid_from, valid_to, coalesce(units, 0)::BIGINT AS unidades,
       CASE WHEN stock <= 0 THEN valid_from ELSE sold_out_at END AS ran_out_at,
       greatest(coalesce(units, 0) - stock, 0)::BIGINT AS oversold
FROM settings LEFT JOIN totals USING (update_id)
