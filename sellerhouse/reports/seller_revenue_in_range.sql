-- uses: items_in_date_range
SELECT seller_id, sum(item_total)::DECIMAL(20, 2) AS revenue, count() AS n
FROM items_in_date_range GROUP BY ALL
