-- uses: winning_updates
WITH judged AS (
    SELECT order_id, order_estimated_delivery_date AS promised_at,
           if(order_delivered_customer_date IS NULL, 'open', 'resolved') AS alert_state,
           ifnull(order_delivered_customer_date, (SELECT max(changed_at) FROM order_updates))
               AS waited_until
    FROM winning_updates WHERE ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT order_id, alert_state, promised_at,
       (waited_until::DATE - promised_at::DATE)::INT AS days_overdue
FROM judged WHERE waited_until > promised_at
