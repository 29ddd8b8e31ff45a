SELECT
    year(decl_day)::INT AS decl_year,
    month(decl_day)::INT AS decl_month,
    competitor,
    count(*) AS line_count,
    coalesce(sum(total_dollar_amount), 0)::BIGINT AS total_dollar_amount,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount
FROM screened_lines JOIN classify_competitors USING (line_id)
WHERE status = 'ok'
GROUP BY ALL
