SELECT company AS competitor, model_family, count(*) AS rule_count, (
    SELECT count(*) FROM import_history stored
    WHERE stored.competitor = family.company AND stored.models IN (
        SELECT model_label FROM catalog_rules rule
        WHERE rule.company = family.company AND rule.model_family = family.model_family
    )
) AS row_count
FROM catalog_rules family
WHERE company IS NOT NULL AND model_label IS NOT NULL
GROUP BY company, model_family
