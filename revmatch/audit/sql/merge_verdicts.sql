-- uses: parse_findings
WITH verdicts AS (
    SELECT DISTINCT run_id, turn - 1 AS finding_no, reply,
           if(json_type = 'object', json_text, NULL) AS v
    FROM extract_json JOIN audit_replies USING (run_id, turn)
)
SELECT run_id, finding_no,
       if(json_type(v, 'id') = 'VARCHAR', v ->> 'id', id) AS id,
       if(json_type(v, 'title') = 'VARCHAR', v ->> 'title', title) AS title,
       if(json_type(v, 'category') = 'VARCHAR', v ->> 'category', category) AS category,
       if(json_type(v, 'status') = 'VARCHAR', v ->> 'status', 'unverified') AS status,
       CASE WHEN v IS NULL THEN left(reply, 300)
            WHEN json_type(v, 'explanation') = 'VARCHAR' THEN v ->> 'explanation'
       END AS explanation,
       if(json_type(v, 'final_impact_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(v ->> 'final_impact_usd' AS DOUBLE), estimated_impact_usd) AS final_impact_usd
FROM parse_findings LEFT JOIN verdicts USING (run_id, finding_no)
WHERE finding_no <= 5
