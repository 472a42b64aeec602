SELECT decision_id, tag, d.topic, d.title, body,
       coalesce(tag IN ('MODEL', 'AUDIT', 'INFRA'), false) AS in_default_briefing,
       count(finding_id) AS findings, count(DISTINCT audit_id) AS audits,
       coalesce(sum(estimated_impact_usd::DECIMAL(28, 2)), 0)::DOUBLE AS claimed_impact_usd
FROM decision_log d LEFT JOIN audit_findings f ON d.topic = f.topic
GROUP BY ALL
