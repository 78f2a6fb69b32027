-- uses: items_with_seller
FROM items_with_seller
