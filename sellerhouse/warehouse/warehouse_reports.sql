-- The small amount that is added before rounding makes up for ties that a double cannot hold.
-- uses: seller_kpis, fact_order_items
WITH mart AS (
    SELECT seller_id, seller_state, seller_city, order_count,
           total_revenue::DECIMAL(14, 2) AS total_revenue,
           (avg_item_price * (1 + 1e-14))::DECIMAL(10, 2) AS avg_item_price,
           round(on_time_rate * (1 + 1e-14), 4) AS on_time_rate,
           round(avg_delay_days * (1 + 1e-14), 2) AS avg_delay_days,
           (avg_review_score * (1 + 1e-14))::DECIMAL(4, 2) AS avg_review_score
    FROM seller_kpis
    WHERE (length(seller_id) > 64 OR length(seller_state) > 4 OR length(seller_city) > 128
           OR abs(total_revenue) >= 1e12 OR abs(avg_delay_days) >= 999999.995
           OR abs(avg_review_score) >= 99.995) IS NOT TRUE
), lines AS (
    FROM fact_order_items
    WHERE (greatest(length(order_id), length(product_id), length(seller_id)) > 64
           OR abs(item_total) >= 1e8) IS NOT TRUE
), sellers AS (
    FROM raw_sellers
    WHERE (length(seller_id) > 64 OR length(seller_zip_code_prefix) > 16
           OR length(seller_city) > 128 OR length(seller_state) > 4) IS NOT TRUE
), lists AS (
    SELECT * EXCLUDE (amount), row_number() OVER (
        PARTITION BY measure ORDER BY amount DESC, seller_id, seller_state, seller_city
    )::INT AS place
    FROM (
        SELECT * EXCLUDE (avg_item_price, avg_delay_days),
               unnest(['order_count', 'total_revenue', 'on_time_rate', 'avg_review_score'])
                   AS measure,
               unnest([order_count, total_revenue, on_time_rate, avg_review_score]::DOUBLE[])
                   AS amount
        FROM mart
    )
), wishes AS (
    SELECT request_id, ifnull(row_limit, 10) AS wanted, ifnull(sort_by, 'total_revenue') AS ranking,
           wanted BETWEEN 0 AND 100
           AND ranking IN ('order_count', 'total_revenue', 'on_time_rate', 'avg_review_score')
               AS allowed
    FROM report_requests WHERE route = 'top'
), scopes AS (
    SELECT '' AS state, avg((delivered_on_time IS TRUE)::INT) AS on_time_rate,
           avg(delivery_delay_days) AS avg_delay_days, count() AS counted
    FROM lines
    UNION ALL
    SELECT seller_state, avg((delivered_on_time IS TRUE)::INT), avg(delivery_delay_days),
           count(DISTINCT order_id)
    FROM lines JOIN sellers USING (seller_id) WHERE seller_state <> '' GROUP BY ALL
)
SELECT request_id, route, outcome, place AS position, scope, seller_id, seller_state, seller_city,
       order_count, total_revenue, avg_item_price, on_time_rate, avg_delay_days, avg_review_score,
       revenue, n
FROM (
    SELECT request_id, 'top' AS route, if(allowed, if(place > 0, 'ok', 'empty'), 'refused')
        AS outcome, lists.*
    FROM wishes LEFT JOIN lists ON measure = if(allowed, ranking, NULL) AND place <= wanted
    UNION ALL BY NAME
    SELECT request_id, route, if(order_count > 0, 'ok', 'not_found') AS outcome, asked.seller_id,
           found.* EXCLUDE (seller_id)
    FROM report_requests AS asked
    LEFT JOIN (
        SELECT DISTINCT ON (seller_id) * FROM mart ORDER BY seller_state, seller_city
    ) AS found ON found.seller_id = asked.seller_id
    WHERE route = 'detail'
    UNION ALL BY NAME
    SELECT request_id, route, 'ok' AS outcome, if(seller_state <> '', seller_state, 'all') AS scope,
           on_time_rate, avg_delay_days, ifnull(counted, 0) AS order_count
    FROM report_requests LEFT JOIN scopes ON state = ifnull(seller_state, '')
    WHERE route = 'fulfillment'
    UNION ALL BY NAME
    SELECT 'range' AS route, 'ok' AS outcome, seller_id, sum(item_total)::DECIMAL(20, 2) AS revenue,
           count() AS n
    FROM lines WHERE purchase_date BETWEEN '2018-01-01' AND '2018-02-01' GROUP BY seller_id
)
