-- uses: seller_kpis
SELECT count() AS seller_count FROM seller_kpis
