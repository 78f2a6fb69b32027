-- uses: kpi_seller_count, overall_on_time_rate, overall_review_score
SELECT (FROM kpi_seller_count) AS seller_count, (FROM overall_on_time_rate) AS on_time_rate,
       (FROM overall_review_score) AS avg_review_score
