-- uses: fct_revenue_summary
SELECT * REPLACE (report_date::VARCHAR AS report_date) FROM fct_revenue_summary
