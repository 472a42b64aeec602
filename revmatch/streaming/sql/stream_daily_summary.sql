-- uses: fct_revenue_summary
SELECT * FROM fct_revenue_summary WHERE reconciliation_status IS DISTINCT FROM 'TOTAL'
