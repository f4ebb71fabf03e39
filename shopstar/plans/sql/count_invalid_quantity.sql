SELECT count(*) FILTER (WHERE quantidade <= 0) AS invalid_quantity FROM lines
