-- uses: seller_kpis
SELECT request_id, order_count IS NOT NULL AS found, asked.seller_id, mart.* EXCLUDE (seller_id)
FROM report_requests AS asked
LEFT JOIN (
    SELECT DISTINCT ON (seller_id) * FROM seller_kpis ORDER BY seller_state, seller_city
) AS mart ON mart.seller_id = asked.seller_id
WHERE route = 'detail'
