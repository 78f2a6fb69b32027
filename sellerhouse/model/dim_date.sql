-- uses: purchase_date_bounds
SELECT first_day + elapsed::INT AS date_key, year(date_key)::INT AS year,
       month(date_key)::INT AS month, day(date_key)::INT AS day,
       (isodow(date_key) % 7)::INT AS day_of_week
FROM (
    SELECT first_day, unnest(range(last_day - first_day + 1)) AS elapsed FROM purchase_date_bounds
)
