SELECT
    competitor,
    models,
    decl_date,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(total_dollar_amount), 0)::BIGINT AS total_dollar_amount
FROM labelled_lines
WHERE line_id IN (SELECT line_id FROM stream_label_lines)
GROUP BY 1, 2, 3
