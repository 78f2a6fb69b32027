-- uses: order_lines, items_with_seller
WITH answers AS (
    SELECT '' AS state, avg((delivered_on_time IS TRUE)::INT) AS on_time_rate,
           avg(delivery_delay_days) AS avg_delay_days, count() AS counted
    FROM order_lines
    UNION ALL
    SELECT seller_state, avg((delivered_on_time IS TRUE)::INT), avg(delivery_delay_days),
           count(DISTINCT order_id)
    FROM items_with_seller WHERE seller_state <> '' GROUP BY ALL
)
SELECT request_id, if(seller_state <> '', seller_state, 'all') AS scope, on_time_rate,
       avg_delay_days, ifnull(counted, 0) AS order_count
FROM report_requests LEFT JOIN answers ON state = ifnull(seller_state, '')
WHERE route = 'fulfillment'
