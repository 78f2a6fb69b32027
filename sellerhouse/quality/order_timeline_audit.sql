WITH tested AS (
    SELECT order_id,
           order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_approved_at AS handover_before_approval,
           order_delivered_customer_date < order_delivered_carrier_date
               AS delivered_before_handover,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           order_purchase_timestamp IS NULL AS no_purchase_time,
           order_estimated_delivery_date IS NULL AS no_estimate,
           order_delivered_customer_date IS NULL
               AND lower(trim(order_status, ' ')) = 'delivered' AS delivered_without_time,
           order_delivered_customer_date IS NOT NULL
               AND lower(trim(order_status, ' ')) IS DISTINCT
               FROM 'delivered' AS time_without_delivered
    FROM raw_orders
)
SELECT order_id, rule, count() AS row_count
FROM tested UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (order_id))))
WHERE broken GROUP BY ALL
