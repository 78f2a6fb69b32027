WITH bills AS (
    SELECT order_id, sum(price + freight_value) AS billed,
           bool_or(price IS NULL OR freight_value IS NULL) AS bill_has_gap
    FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY ALL
), payments AS (
    SELECT order_id, sum(payment_value) AS paid, bool_or(payment_value IS NULL) AS payment_has_gap
    FROM raw_payments WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, billed::DECIMAL(20, 2) AS billed, paid::DECIMAL(20, 2) AS paid,
       (paid - billed)::DECIMAL(20, 2) AS difference,
       CASE WHEN payment_has_gap IS NULL THEN 'no_payment'
            WHEN bill_has_gap IS NULL THEN 'no_lines'
            WHEN bill_has_gap OR payment_has_gap THEN 'incomplete'
            WHEN difference = 0 THEN 'matched'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS outcome
FROM bills FULL JOIN payments USING (order_id)
