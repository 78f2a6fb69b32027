-- uses: duplicate_key_audit
SELECT table_name, row_count FROM duplicate_key_audit WHERE table_name <> 'raw_category_translation'
