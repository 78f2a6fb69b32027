-- uses: seller_orders
WITH judged AS (
    SELECT seller_id, count() AS n, count() FILTER (delivered_at <= promised_at) AS k,
           1.96::DOUBLE AS z
    FROM seller_orders WHERE delivered_at IS NOT NULL AND promised_at IS NOT NULL GROUP BY seller_id
)
SELECT seller_id, n AS judged_orders, k / n AS on_time_rate,
       round((2 * k + z * z - z * sqrt(z * z + 4 * k * (1 - k / n))) / (2 * (n + z * z)), 9)
           AS assured_rate,
       rank() OVER (ORDER BY assured_rate DESC) AS reliability_rank
FROM judged
