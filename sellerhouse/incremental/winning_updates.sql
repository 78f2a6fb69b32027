SELECT DISTINCT ON (order_id) *, order_purchase_timestamp::DATE AS purchase_date,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS delivery_delay_days,
       if(order_delivered_customer_date IS NULL, NULL,
          (order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE)
           AS delivered_on_time,
       (order_delivered_customer_date::DATE - purchase_date)::INT AS fulfillment_days
FROM order_updates ORDER BY changed_at DESC, update_id DESC
