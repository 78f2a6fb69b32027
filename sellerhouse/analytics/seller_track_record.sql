-- uses: seller_orders
SELECT this.order_id, this.seller_id, this.purchased_at, count(past.order_id) AS prior_deliveries,
       count() FILTER (past.delivered_at <= past.promised_at) / nullif(count(past.order_id), 0)
           AS prior_on_time_rate,
       max(past.delivered_at) AS last_delivery_at
FROM seller_orders AS this LEFT JOIN seller_orders AS past
    ON past.seller_id = this.seller_id AND past.delivered_at < this.purchased_at
WHERE this.purchased_at IS NOT NULL GROUP BY ALL
