-- uses: fact_orders, winning_updates
FROM fact_orders ANTI JOIN winning_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, exported_at) FROM winning_updates
