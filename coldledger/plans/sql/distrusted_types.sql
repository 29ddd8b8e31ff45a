SELECT competitor, comp_types, models, count(*) AS row_count
FROM import_history stored
WHERE EXISTS (
    SELECT 1 FROM maker_rules rule
    WHERE rule_kind = 'void_type' AND rule.competitor = stored.competitor AND find_text = comp_types
)
GROUP BY ALL
