-- uses: finding_cases, detect_findings
WITH measured AS (
    SELECT finding_id, f.category, ifnull(estimated_impact_usd, 0)::DECIMAL(18, 2) AS claimed,
           f.category IN (SELECT category FROM detect_findings) AS known,
           count(impact) AS cases, ifnull(sum(impact), 0) AS actual
    FROM audit_findings f
    LEFT JOIN finding_cases c ON c.category = f.category
        AND c.user_id = ifnull(f.user_id, c.user_id)
        AND c.report_date = ifnull(f.report_date, c.report_date)
    GROUP BY finding_id, f.category, estimated_impact_usd
)
SELECT finding_id, category, claimed::DOUBLE AS claimed_impact_usd,
       if(known, cases, NULL) AS affected_count,
       if(known, actual, NULL)::DOUBLE AS measured_impact_usd,
       CASE WHEN known IS NOT TRUE THEN 'unverified'
            WHEN cases = 0 THEN 'retracted'
            WHEN abs(actual - claimed) <= 0.01 THEN 'confirmed'
            ELSE 'revised' END AS status
FROM measured
