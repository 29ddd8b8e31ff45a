SELECT
    rule_id,
    company,
    count(line_id) AS hit_lines,
    count(*) FILTER (is_sole) AS sole_lines,
    coalesce(sum(total_euro_amount) FILTER (is_sole), 0)::BIGINT AS sole_euros
FROM catalog_rules
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY line_id) = 1 AS is_sole FROM spares_hits)
    USING (rule_id)
WHERE pattern <> '' OR minimum <> 0
GROUP BY 1, 2
