SELECT
    competitor,
    models,
    decl_date,
    count(*) AS line_count,
    coalesce(sum(quantity), 0) AS quantity,
    coalesce(sum(total_dollar_amount), 0)::BIGINT AS total_dollar_amount
FROM dated_history
WHERE competitor IS NOT NULL AND models IS NOT NULL
GROUP BY competitor, models, decl_date
