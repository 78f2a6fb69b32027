WITH stages AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           unnest(['approval', 'handling', 'transit', 'total']) AS stage,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_purchase_timestamp]) AS began,
           unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
                   order_delivered_customer_date]) AS ended
    FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL
), durations AS (SELECT *, (epoch_us(ended) - epoch_us(began)) / 3.6e9 AS took FROM stages)
SELECT purchase_month, stage, count() FILTER (took >= 0) AS measured_count,
       count() FILTER (took < 0) AS negative_count, avg(took) FILTER (took >= 0) AS mean_hours,
       (list(took ORDER BY took) FILTER (took >= 0))[(measured_count + 1) // 2] AS median_hours,
       (list(took ORDER BY took) FILTER (took >= 0))[(9 * measured_count + 9) // 10] AS p90_hours
FROM durations WHERE took IS NOT NULL GROUP BY purchase_month, stage
