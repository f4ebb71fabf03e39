WITH l AS (
    SELECT CAST(event_time AS DATE) AS dia, event_id, unnest(products) AS x FROM events WHERE op = 'upsert'
)
SELECT e.dia, e.events, coalesce(l.lines, 0) AS lines, coalesce(l.invalid_quantity, 0) AS invalid_quantity,
       coalesce(l.null_quantity, 0) AS null_quantity, coalesce(l.negative_price, 0) AS negative_price,
       coalesce(l.null_discount, 0) AS null_discount, coalesce(l.unknown_product, 0) AS unknown_product
FROM (SELECT CAST(event_time AS DATE) AS dia, count(*) AS events FROM events WHERE op = 'upsert' GROUP BY 1) e
LEFT JOIN (
    SELECT dia, count(*) AS lines, count(*) FILTER (WHERE x.quantity <= 0) AS invalid_quantity,
           count(*) FILTER (WHERE x.quantity IS NULL) AS null_quantity,
           count(*) FILTER (WHERE x.price < 0) AS negative_price,
           count(*) FILTER (WHERE x.discountPercentage IS NULL) AS null_discount,
           count(*) FILTER (WHERE x.id IS NULL) AS unknown_product
    FROM l GROUP BY dia
) l USING (dia)
