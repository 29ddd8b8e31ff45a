SELECT
    longest.competitor,
    longest.models AS longest_model,
    by_token.models AS token_model,
    count(*) AS line_count,
    coalesce(sum(total_dollar_amount), 0)::BIGINT AS total_dollar_amount,
    min(line_id) AS example_line_id
FROM declarations
JOIN match_models longest USING (line_id)
JOIN match_models_by_token by_token USING (line_id)
WHERE longest.models <> by_token.models
GROUP BY 1, 2, 3
