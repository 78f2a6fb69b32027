-- uses: fact_order_items
FROM fact_order_items WHERE purchase_date >= DATE '2018-01-01'
    AND purchase_date <= DATE '2018-02-01'
