-- uses: merge_verdicts
SELECT run_id,
       count(*) FILTER (status = 'confirmed') AS confirmed_count,
       ifnull(string_agg(title, ', ' ORDER BY finding_no) FILTER (status = 'confirmed'), 'none')
           AS confirmed_titles,
       count(*) FILTER (status <> 'confirmed') AS other_count,
       ifnull(string_agg(title, ', ' ORDER BY finding_no) FILTER (status <> 'confirmed'), 'none')
           AS other_titles
FROM merge_verdicts
GROUP BY ALL
