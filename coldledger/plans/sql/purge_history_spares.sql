-- The underscores are undone, last rule first, on a text that travels as the first of a pair.
WITH steps AS (
    SELECT competitor, list([new_text, find_text] ORDER BY rule_no DESC) AS undoing
    FROM maker_rules
    WHERE rule_kind = 'underscore' AND new_text <> ''
    GROUP BY competitor
), texts AS (
    SELECT *, row_number() OVER () AS row_no, list_reduce(
        list_concat([[detailed_description]], undoing),
        lambda done, step: [replace(done[1], step[1], step[2])]
    )[1] AS text
    FROM old_history LEFT JOIN steps USING (competitor)
), hits AS (
    SELECT row_no, decl_year, decl_month, total_euro_amount, min(rule_id) AS rule_id
    FROM texts JOIN catalog_rules ON company = competitor
    WHERE CASE
        WHEN NOT is_valid_pattern THEN false
        WHEN pattern <> '' AND minimum <> 0
            THEN regexp_matches(text, pattern) AND euros_unit_price < minimum
        WHEN pattern <> '' THEN regexp_matches(text, pattern)
        WHEN minimum <> 0 THEN euros_unit_price IS NULL OR euros_unit_price <= minimum
    END
    GROUP BY ALL
)
SELECT
    decl_year, decl_month, rule_id,
    count(*) AS deleted_rows,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS deleted_euros
FROM hits
GROUP BY ALL
