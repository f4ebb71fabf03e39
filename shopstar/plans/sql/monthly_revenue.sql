SELECT ano_mes, faturamento FROM monthly ORDER BY ano_mes
