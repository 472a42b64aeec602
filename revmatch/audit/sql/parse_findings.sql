-- uses: extract_json
WITH elements AS (
    SELECT run_id, generate_subscripts(json_extract(json_text, '$[*]'), 1)::INT AS finding_no,
           unnest(json_extract(json_text, '$[*]')) AS e
    FROM extract_json
    WHERE turn = 1 AND json_type = 'array'
)
SELECT run_id, finding_no,
       if(json_type(e, 'id') = 'VARCHAR', e ->> 'id', 'F' || finding_no) AS id,
       if(json_type(e, 'title') = 'VARCHAR', e ->> 'title', 'Untitled') AS title,
       if(json_type(e, 'finding') = 'VARCHAR', e ->> 'finding', NULL) AS finding,
       if(json_type(e, 'category') = 'VARCHAR', e ->> 'category', NULL) AS category,
       if(json_type(e, 'estimated_impact_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(e ->> 'estimated_impact_usd' AS DOUBLE), 0) AS estimated_impact_usd,
       if(json_type(e, 'confidence') = 'VARCHAR', e ->> 'confidence', NULL) AS confidence,
       if(json_type(e, 'verification_sql') = 'VARCHAR', e ->> 'verification_sql', '')
           AS verification_sql
FROM elements
