-- uses: fact_orders, winning_updates
WITH compared AS (
    SELECT w.order_id, w.purchase_date, w.delivered_on_time, w.delivery_delay_days,
           count(o.order_id) AS old_rows,
           bool_or(o.purchase_date IS DISTINCT FROM w.purchase_date
                   OR o.delivered_on_time IS DISTINCT FROM w.delivered_on_time
                   OR o.delivery_delay_days IS DISTINCT FROM w.delivery_delay_days) AS moved
    FROM winning_updates AS w LEFT JOIN fact_orders AS o ON o.order_id = w.order_id GROUP BY ALL
)
SELECT if(old_rows = 0, 'insert', 'update') AS action, order_id, order_item_id, product_id,
       seller_id, (price + freight_value)::DECIMAL(11, 2) AS item_total, purchase_date,
       delivered_on_time, delivery_delay_days
FROM raw_order_items JOIN compared USING (order_id) WHERE old_rows <> 1 OR moved
