SELECT
    rule_id,
    company,
    model_label,
    CASE WHEN company IS NOT NULL AND model_label IS NOT NULL THEN row_number() OVER (
        PARTITION BY company, model_label IS NULL ORDER BY length(model_family) DESC, rule_id
    )::INT END AS try_order,
    CASE WHEN pattern <> '' THEN if(minimum <> 0, 'both', 'pattern')
         ELSE if(minimum <> 0, 'price', 'none') END AS spares_kind,
    CASE WHEN NOT is_valid_pattern THEN 'bad_pattern'
         WHEN company IS NULL OR company NOT IN (SELECT competitor FROM competitor_aliases)
             THEN 'unknown_company'
         WHEN model_label IS NULL THEN 'no_family'
         WHEN upper(model_label) <> model_label THEN 'lower_case'
         WHEN row_number() OVER (PARTITION BY company, model_label ORDER BY rule_id) > 1
             THEN 'repeat' END AS problem
FROM catalog_rules
