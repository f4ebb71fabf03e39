SELECT count(*) FILTER (WHERE preco_unit < 0) AS negative_price FROM lines
