-- uses: items_with_review
SELECT order_id, order_item_id, product_id, seller_id, seller_state, seller_city, price,
       item_total, purchase_date, delivered_on_time, review_score
FROM items_with_review JOIN raw_sellers USING (seller_id)
