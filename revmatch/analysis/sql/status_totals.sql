-- uses: matched_payments
SELECT reconciliation_status, count(*) AS tx_count, sum(amount)::DOUBLE AS server_revenue,
       sum(amount - delta)::DOUBLE AS client_declared_revenue
FROM matched_payments
GROUP BY ALL
