-- uses: merge_verdicts
SELECT false AS is_total, status, count(*) AS findings, count(DISTINCT run_id) AS runs
FROM merge_verdicts GROUP BY status
UNION ALL
SELECT true, NULL, count(*), count(DISTINCT run_id) FROM merge_verdicts
