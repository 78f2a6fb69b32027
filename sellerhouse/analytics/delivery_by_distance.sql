-- uses: order_lines, one_row_per_seller, one_row_per_customer
WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(median(geolocation_lat)) AS lat,
           radians(median(geolocation_lng)) AS lng,
           cos(lat) * cos(lng) AS x, cos(lat) * sin(lng) AS y, sin(lat) AS z
    FROM raw_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
    GROUP BY prefix
), trips AS (
    SELECT freight_value, fulfillment_days,
           2 * 6371 * asin(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2) AS km
    FROM order_lines LEFT JOIN one_row_per_seller USING (seller_id)
    LEFT JOIN one_row_per_customer USING (customer_id)
    LEFT JOIN places AS a ON a.prefix = seller_prefix
    LEFT JOIN places AS b ON b.prefix = customer_prefix
)
SELECT (250 * floor(km / 250))::INT AS band_km, count() AS line_count, avg(km) AS avg_km,
       avg(freight_value) AS avg_freight, avg(fulfillment_days) AS avg_fulfillment_days
FROM trips GROUP BY ALL
