WITH d AS (SELECT DISTINCT * FROM carts),
c AS (
    SELECT id,
           CAST(round_even(total * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS api_total,
           coalesce(list_sum([CAST(round_even(x.price * x.quantity * 100.0, 0) / 100.0 AS DECIMAL(18,2)) FOR x IN products]),
                    CAST(0 AS DECIMAL(18,2))) AS computed_total,
           CAST(round_even(discountedTotal * 100.0, 0) / 100.0 AS DECIMAL(18,2)) AS api_net,
           coalesce(list_sum([
               CAST(round_even((round_even(x.price * x.quantity * 100.0, 0) / 100.0
                   - round_even(round_even(x.price * x.quantity * 100.0, 0) / 100.0 * x.discountPercentage / 100.0 * 100.0, 0) / 100.0)
                   * 100.0, 0) / 100.0 AS DECIMAL(18,2))
               FOR x IN products]), CAST(0 AS DECIMAL(18,2))) AS computed_net
    FROM d
)
SELECT id, api_total, CAST(computed_total AS DECIMAL(18,2)) AS computed_total, api_net,
       CAST(computed_net AS DECIMAL(18,2)) AS computed_net,
       CAST(api_total - computed_total AS DECIMAL(18,2)) AS diff_total, CAST(api_net - computed_net AS DECIMAL(18,2)) AS diff_net
FROM c
WHERE api_total IS NULL OR api_net IS NULL OR api_total <> computed_total OR api_net <> computed_net
