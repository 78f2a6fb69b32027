-- uses: items_with_seller
WITH totals AS (
    SELECT seller_id, seller_state, seller_city, sum(item_total)::DECIMAL(20, 2) AS total_revenue,
           count() FILTER (delivered_on_time) AS on_time, count() AS lines
    FROM items_with_seller GROUP BY ALL
)
SELECT seller_id, seller_state, seller_city, total_revenue, on_time / lines AS on_time_rate,
       count() OVER peers AS peer_count,
       rank() OVER (peers ORDER BY total_revenue DESC) AS revenue_rank,
       rank() OVER (peers ORDER BY on_time / lines DESC) AS on_time_rank,
       sum(on_time) OVER peers / sum(lines) OVER peers AS state_on_time_rate
FROM totals WINDOW peers AS (PARTITION BY seller_state)
