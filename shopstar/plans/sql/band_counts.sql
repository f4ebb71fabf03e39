SELECT 'price' AS dimension, faixa_preco AS band, count(*) AS rows FROM dim_products GROUP BY faixa_preco
UNION ALL
SELECT 'age', faixa_etaria, count(*) FROM dim_customers GROUP BY faixa_etaria
