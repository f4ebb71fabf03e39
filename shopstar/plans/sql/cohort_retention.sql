WITH bm AS (
    SELECT DISTINCT cliente_id, date_trunc('month', data_pedido) AS m FROM fact_sales WHERE cliente_id IS NOT NULL
), f AS (
    SELECT cliente_id, min(m) AS c FROM bm GROUP BY cliente_id
), sizes AS (
    SELECT strftime(c, '%Y-%m') AS cohort, count(*) AS cohort_size FROM f GROUP BY 1
), active AS (
    SELECT strftime(f.c, '%Y-%m') AS cohort, CAST(date_diff('month', f.c, bm.m) AS INTEGER) AS months_since,
           count(*) AS active
    FROM bm JOIN f USING (cliente_id) GROUP BY 1, 2
)
SELECT a.cohort, a.months_since, s.cohort_size, a.active, round(10000.0 * a.active / s.cohort_size) / 100.0 AS retention_pct
FROM active a JOIN sizes s USING (cohort) ORDER BY 1, 2
