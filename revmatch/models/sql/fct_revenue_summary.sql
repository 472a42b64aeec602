-- uses: matched_payments
SELECT report_date,
       if(grouping(m.reconciliation_status) = 1, 'TOTAL', m.reconciliation_status)
           AS reconciliation_status,
       count(*) AS tx_count,
       sum(amount)::DOUBLE AS server_revenue,
       sum(amount - delta)::DOUBLE AS client_declared_revenue,
       sum(delta)::DOUBLE AS revenue_delta
FROM matched_payments m
GROUP BY report_date, ROLLUP (m.reconciliation_status)
