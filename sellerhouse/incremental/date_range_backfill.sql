-- uses: fact_orders, fact_orders_upsert
WITH versions AS (
    SELECT *, (purchase_date BETWEEN DATE '2018-08-01' AND DATE '2018-10-31') IS TRUE AS rebuilt
    FROM (
        SELECT false AS corrected, purchase_date, delivered_on_time FROM fact_orders
        UNION ALL SELECT true, purchase_date, delivered_on_time FROM fact_orders_upsert
    )
)
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, rebuilt,
       count() FILTER (NOT corrected) AS rows_before,
       count() FILTER (corrected = rebuilt) AS rows_after,
       count() FILTER (NOT corrected AND delivered_on_time) AS on_time_before,
       count() FILTER (corrected = rebuilt AND delivered_on_time) AS on_time_after
FROM versions WHERE rebuilt OR NOT corrected GROUP BY ALL
