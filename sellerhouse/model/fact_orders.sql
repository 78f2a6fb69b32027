SELECT order_id, customer_id, order_status, order_purchase_timestamp::DATE AS purchase_date,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       (arrival::DATE - promise::DATE)::INT AS delivery_delay_days,
       if(arrival IS NULL, NULL, (arrival <= promise) IS TRUE) AS delivered_on_time,
       (arrival::DATE - purchase_date)::INT AS fulfillment_days
FROM (
    SELECT *, order_delivered_customer_date AS arrival, order_estimated_delivery_date AS promise
    FROM raw_orders
)
