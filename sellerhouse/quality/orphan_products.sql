-- uses: orphan_key_audit
SELECT * EXCLUDE (relation) FROM orphan_key_audit WHERE relation = 'line_product'
