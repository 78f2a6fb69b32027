WITH pooled AS (
    SELECT seller_state AS state, seller_city AS city FROM raw_sellers
    UNION ALL SELECT customer_state, customer_city FROM raw_customers
), spellings AS (
    SELECT upper(trim(state, ' ')) AS state_code, city,
           trim(regexp_replace(regexp_replace(
               translate(lower(city), 'áàâãäéèêëíìîïóòôõöúùûüçñ', 'aaaaaeeeeiiiiooooouuuucn'),
               '[\x{0300}-\x{036F}]', '', 'g'), ' +', ' ', 'g'), ' ') AS city_key,
           count() AS row_count
    FROM pooled WHERE city IS NOT NULL GROUP BY ALL
)
SELECT *, first_value(city) OVER (PARTITION BY state_code, city_key ORDER BY row_count DESC, city)
              AS standard_city
FROM spellings
