-- uses: parquet_export
SELECT table_name, row_count FROM parquet_export WHERE table_name <> 'seller_kpis'
