SELECT
    foreign_exporter,
    arg_min(near.competitor, near.alias_id) AS suggested_competitor,
    arg_min(near.alias_text, near.alias_id) AS alias_text,
    line_count,
    total_dollar_amount
FROM (
    SELECT *, unnest(regexp_extract_all(foreign_exporter, '[A-Z]+')) AS word
    FROM exporter_totals
    WHERE alias_id IS NULL
)
JOIN competitor_aliases near
    ON length(near.alias_text) >= 6 AND levenshtein(word, near.alias_text) = 1
GROUP BY foreign_exporter, line_count, total_dollar_amount
