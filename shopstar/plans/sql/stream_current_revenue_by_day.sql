SELECT CAST(w.event_time AS DATE) AS dia, count(*) AS carts, CAST(sum(e.net_value) AS DECIMAL(18,2)) AS faturamento
FROM winners w JOIN events_net e USING (event_id)
WHERE w.op = 'upsert'
GROUP BY 1
