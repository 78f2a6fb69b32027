-- uses: parquet_export, staged_violations
SELECT table_name, row_count AS staged_rows, count() FILTER (list_count(broken) > 0) AS unfit_rows,
       if(unfit_rows = 0, row_count, 0) AS loaded_rows, loaded_rows = row_count AS matches
FROM parquet_export LEFT JOIN staged_violations USING (table_name)
GROUP BY table_name, row_count
