-- Distinct catalogue price changes with the price parsed leniently.
WITH
ws AS (
    SELECT '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS cls
),
updates AS (
    SELECT u.*, CASE WHEN regexp_matches(regexp_replace(price, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g'),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(regexp_replace(price, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g') AS DOUBLE)
                END AS preco
    FROM (SELECT DISTINCT ON (update_id) * FROM price_updates ORDER BY update_id) u, ws
),
products_price AS (
    SELECT p.*, CASE WHEN regexp_matches(regexp_replace(price, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g'),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(regexp_replace(price, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g') AS DOUBLE)
                END AS preco_num
    FROM products p, ws
)
