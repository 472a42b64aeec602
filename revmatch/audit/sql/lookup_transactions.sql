-- uses: payments
WITH words AS (
    SELECT DISTINCT finding_id, unnest(regexp_extract_all(finding, '[A-Za-z0-9_]+')) AS tx_id
    FROM audit_findings
)
SELECT finding_id, tx_id, status IS NOT NULL AS found, ext_id, status,
       amount::DOUBLE AS server_amount, reconciliation_status
FROM words LEFT JOIN payments USING (tx_id)
WHERE regexp_full_match(tx_id, 'tx_[0-9]+')
