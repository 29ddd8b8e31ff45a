-- Every pair of an accepted line and a catalog row of its company that marks it as a spare.
SELECT line_id, rule_id, total_euro_amount
FROM screened_lines
JOIN prepare_descriptions USING (line_id)
JOIN catalog_rules ON company = competitor
WHERE status = 'ok' AND CASE
    WHEN NOT is_valid_pattern THEN false
    WHEN pattern <> '' AND minimum <> 0
        THEN regexp_matches(rewritten_text, pattern) AND euros_unit_price < minimum
    WHEN pattern <> '' THEN regexp_matches(rewritten_text, pattern)
    WHEN minimum <> 0 THEN euros_unit_price IS NULL OR euros_unit_price <= minimum
END
