-- The star schema as DuckDB views over the raw tables (products, users,
-- carts), with seed 42 and order window 2024-12-30 .. 2026-06-30 (547 days).
WITH
ws AS (
    -- Unicode white space, as Java's (?U)\s
    SELECT '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS cls
),
lines AS (
    SELECT pedido_id, cliente_id, l.id AS produto_id, l.quantity AS quantidade,
           l.price AS preco_unit, l.discountPercentage AS desconto_pct
    FROM (SELECT id AS pedido_id, userId AS cliente_id, unnest(products) AS l FROM carts)
),
order_date AS (
    SELECT pedido_id,
           DATE '2024-12-30' + CAST(least(floor(547 * sqrt(
               CAST(('0x' || substr(md5('42:' || CAST(pedido_id AS VARCHAR)), 1, 13)) AS BIGINT)
               / 4503599627370496.0)), 546) AS INTEGER) AS data_pedido
    FROM (SELECT DISTINCT pedido_id FROM lines)
),
amounts AS (
    SELECT l.*, o.data_pedido,
           round_even(preco_unit * quantidade * 100.0, 0) / 100.0 AS vb
    FROM lines l JOIN order_date o USING (pedido_id)
),
amounts2 AS (
    SELECT *, round_even(vb * desconto_pct / 100.0 * 100.0, 0) / 100.0 AS vd FROM amounts
),
fact_sales AS (
    SELECT pedido_id, data_pedido, cliente_id, produto_id, quantidade, preco_unit, desconto_pct,
           CAST(vb AS DECIMAL(18,2)) AS valor_bruto,
           CAST(vd AS DECIMAL(18,2)) AS valor_desconto,
           CAST(round_even((vb - vd) * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS valor_liquido
    FROM amounts2
),
products_parsed AS (
    SELECT p.*, CASE WHEN regexp_matches(regexp_replace(price, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g'),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(regexp_replace(price, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g') AS DOUBLE)
                END AS preco_num
    FROM products p, ws
),
dim_products AS (
    SELECT id AS produto_id, title AS titulo, category AS categoria, coalesce(brand, 'Sem marca') AS marca,
           preco_num AS preco,
           CASE WHEN preco_num IS NULL THEN 'Desconhecido' WHEN preco_num < 10 THEN 'Ate R$10'
                WHEN preco_num < 50 THEN 'R$10-50' WHEN preco_num < 200 THEN 'R$50-200'
                WHEN preco_num < 1000 THEN 'R$200-1000' ELSE 'Acima de R$1000' END AS faixa_preco,
           rating AS avaliacao, stock AS estoque, availabilityStatus AS status_estoque
    FROM products_parsed
),
users_parsed AS (
    SELECT u.*, CASE WHEN regexp_matches(regexp_replace(age, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g'),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(regexp_replace(age, '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g') AS DOUBLE)
                END AS idade_num,
           regexp_replace(coalesce(firstName, '') || ' ' || coalesce(lastName, ''),
                          '^' || ws.cls || '+|' || ws.cls || '+$', '', 'g') AS nome
    FROM users u, ws
),
dim_customers AS (
    SELECT id AS cliente_id, nome AS nome_completo, idade_num AS idade,
           CASE WHEN idade_num IS NULL THEN 'Desconhecida' WHEN idade_num < 25 THEN '18-24'
                WHEN idade_num < 35 THEN '25-34' WHEN idade_num < 45 THEN '35-44'
                WHEN idade_num < 55 THEN '45-54' ELSE '55+' END AS faixa_etaria,
           gender AS genero, address.city AS cidade, address.state AS estado, address.country AS pais,
           company.name AS empresa, company.department AS departamento, company.title AS cargo
    FROM users_parsed
),
date_spine AS (
    SELECT CAST(d AS DATE) AS data
    FROM (SELECT min(data_pedido) AS lo, max(data_pedido) AS hi FROM fact_sales) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
    WHERE b.lo IS NOT NULL
),
dim_calendar AS (
    SELECT data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
           (['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'])[month(data)] AS nome_mes,
           strftime(data, '%Y-%m') AS ano_mes, CAST(quarter(data) AS INTEGER) AS trimestre,
           CAST(isodow(data) - 1 AS INTEGER) AS dia_semana,
           (['Seg','Ter','Qua','Qui','Sex','Sab','Dom'])[isodow(data)] AS nome_dia,
           isodow(data) >= 6 AS fim_de_semana
    FROM date_spine
),
fact_cal AS (
    SELECT f.*, c.ano, c.mes, c.nome_mes, c.ano_mes, c.trimestre, c.dia_semana, c.nome_dia, c.fim_de_semana
    FROM fact_sales f JOIN dim_calendar c ON f.data_pedido = c.data
),
monthly AS (
    SELECT ano_mes, CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS faturamento FROM fact_cal GROUP BY ano_mes
)
