-- uses: seller_kpis
SELECT (row_number() OVER (ORDER BY total_revenue DESC, seller_id, seller_state, seller_city))::INT
           AS position,
       seller_id, seller_state, order_count, total_revenue, on_time_rate, avg_review_score
FROM seller_kpis QUALIFY position <= 5
