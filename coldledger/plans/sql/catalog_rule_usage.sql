SELECT
    rule_id,
    listed.company,
    count(line_id) AS matched_lines,
    count(*) FILTER (place = 1) AS won_lines,
    CASE WHEN matched_lines = 0 THEN 'unused' WHEN won_lines = 0 THEN 'shadowed' ELSE 'used' END
        AS rule_status
FROM model_catalog listed LEFT JOIN rule_matches USING (rule_id)
GROUP BY 1, 2
