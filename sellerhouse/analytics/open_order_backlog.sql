WITH live AS (
    SELECT order_purchase_timestamp::DATE AS opens, order_estimated_delivery_date::DATE AS due,
           if(order_delivered_customer_date::DATE < opens, opens,
           order_delivered_customer_date::DATE)
               AS closes
    FROM raw_orders
    WHERE order_purchase_timestamp IS NOT NULL
      AND ifnull(lower(trim(order_status, ' ')), '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT min(opens) + unnest(range(max(opens) - min(opens) + 1))::INT AS date_key FROM live
)
SELECT date_key, count() FILTER (opens = date_key) AS opened,
       count() FILTER (closes = date_key) AS closed,
       count() FILTER (closes IS NULL OR closes > date_key) AS open_orders,
       count() FILTER ((closes IS NULL OR closes > date_key) AND due <= date_key) AS overdue_orders
FROM calendar JOIN live ON opens <= date_key GROUP BY ALL
