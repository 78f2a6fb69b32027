-- uses: winning_updates
SELECT order_id, update_id, changed_at,
       (SELECT min(u.changed_at) FROM order_updates AS u WHERE u.order_id = w.order_id)
           AS first_changed_at,
       order_status, delivered_on_time, delivery_delay_days
FROM winning_updates AS w
