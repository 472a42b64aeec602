-- uses: check_causality
SELECT count(*) AS causality_violations FROM check_causality
