-- uses: raw_columns, raw_cells, duplicate_key_audit
WITH counted AS (
    SELECT table_name, column_name, cell, count() AS copies FROM raw_cells GROUP BY ALL
)
SELECT table_name, column_name, row_count,
       (row_count - ifnull(sum(copies), 0))::BIGINT AS null_count,
       count(cell) AS distinct_count, ifnull(max(copies), 0) AS top_count,
       if(data_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length,
       if(data_type = 'VARCHAR', sum(if(trim(cell, ' ') = '', copies, 0)), NULL)::BIGINT
           AS blank_count,
       if(data_type = 'VARCHAR', sum(if(trim(cell, ' ') NOT IN ('', cell), copies, 0)),
       NULL)::BIGINT
           AS padded_count
FROM raw_columns JOIN duplicate_key_audit USING (table_name)
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, data_type, row_count
