-- uses: duplicate_key_audit
SELECT table_name, duplicate_rows FROM duplicate_key_audit
WHERE table_name IN ('raw_orders', 'raw_sellers')
