SELECT finding_id, audit_id, title, category, topic, estimated_impact_usd
FROM audit_findings f
WHERE NOT EXISTS (FROM decision_log WHERE topic = f.topic AND tag IN ('MODEL', 'AUDIT', 'INFRA'))
