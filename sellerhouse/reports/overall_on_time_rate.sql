-- uses: order_lines
SELECT avg((delivered_on_time IS TRUE)::INT) AS on_time_rate FROM order_lines
