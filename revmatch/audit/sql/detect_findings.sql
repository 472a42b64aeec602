-- uses: finding_cases
SELECT category, count(impact) AS affected_count, ifnull(sum(impact), 0)::DOUBLE AS impact_usd
FROM (VALUES ('overcount'), ('attribution_gap'), ('undercount'), ('semantic_drift'),
             ('causality_violation')) categories (category)
LEFT JOIN finding_cases USING (category)
GROUP BY ALL
