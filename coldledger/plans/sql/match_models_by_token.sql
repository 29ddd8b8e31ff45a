WITH winner AS (
    SELECT line_id, rule.*
    FROM line_tokens JOIN catalog_rules rule ON company = competitor
    WHERE model_label IS NOT NULL AND contains(token, model_family)
        AND (details = '' OR strpos(token, model_family) < strpos(token, details))
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY token_no DESC, rule_id DESC) = 1
)
SELECT
    line_id,
    competitor,
    rule_id,
    coalesce(model_label, if(competitor = 'Other', 'Unknown_Company', 'Unknown_Model')) AS models,
    if(rule_id IS NULL, '', compressor_type) AS catalog_type,
    coalesce(compressor_family, 'Unknown_Family') AS comp_family
FROM prepare_descriptions LEFT JOIN winner USING (line_id)
