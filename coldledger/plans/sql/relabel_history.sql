WITH stored AS (
    SELECT
        coalesce(competitor, 'Other') AS competitor,
        coalesce(detailed_description, '') AS text,
        coalesce(models, '') AS old_models,
        total_euro_amount
    FROM import_history
), rematched AS (
    SELECT *, CASE
        WHEN competitor <> 'Other' AND competitor IN (SELECT company FROM model_catalog)
        THEN coalesce((
            SELECT model_label FROM catalog_rules
            WHERE company = competitor AND model_label IS NOT NULL AND contains(text, model_family)
                AND (details = '' OR strpos(text, model_family) < strpos(text, details))
            ORDER BY length(model_family) DESC, rule_id
            LIMIT 1
        ), 'Unknown_Model')
        ELSE 'Unknown_Company'
    END AS new_models
    FROM stored
)
SELECT
    competitor,
    old_models,
    new_models,
    count(*) AS changed_rows,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount
FROM rematched
WHERE new_models <> old_models
GROUP BY competitor, old_models, new_models
