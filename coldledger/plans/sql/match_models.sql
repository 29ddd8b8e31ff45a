SELECT
    line.line_id,
    competitor,
    rule_id,
    CASE WHEN rule_id IS NOT NULL THEN model_label
         WHEN competitor <> 'Other' AND competitor IN (SELECT company FROM model_catalog)
             THEN 'Unknown_Model'
         ELSE 'Unknown_Company' END AS models,
    if(rule_id IS NULL, '', compressor_type) AS catalog_type,
    coalesce(compressor_family, 'Unknown_Family') AS comp_family
FROM prepare_descriptions line
LEFT JOIN (SELECT * FROM rule_matches WHERE place = 1) winner ON winner.line_id = line.line_id
