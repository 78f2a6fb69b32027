-- uses: staged_violations
SELECT table_name, row_key, split_part(violation, ' ', 1) AS column_name,
       split_part(violation, ' ', 2) AS rule, count() AS row_count
FROM (SELECT table_name, row_key, unnest(broken) AS violation FROM staged_violations)
WHERE violation IS NOT NULL GROUP BY ALL
