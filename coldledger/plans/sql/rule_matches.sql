-- Every model rule that matches a line's whole text; place 1 is the winner.
SELECT line_id, rule.*, row_number() OVER (
    PARTITION BY line_id ORDER BY length(model_family) DESC, rule_id
) AS place
FROM prepare_descriptions JOIN catalog_rules rule ON company = competitor
WHERE competitor <> 'Other' AND model_label IS NOT NULL AND contains(match_text, model_family)
    AND (details = '' OR strpos(match_text, model_family) < strpos(match_text, details))
