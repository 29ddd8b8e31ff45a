SELECT
    competitor,
    models,
    count(*) FILTER (is_before) AS rows_before,
    coalesce(sum(total_euro_amount) FILTER (is_before), 0)::BIGINT AS euros_before,
    first(detailed_description ORDER BY decl_date, detailed_description) FILTER (is_before)
        AS first_description_before,
    count(*) FILTER (NOT is_before) AS rows_after,
    coalesce(sum(total_euro_amount) FILTER (NOT is_before), 0)::BIGINT AS euros_after,
    first(detailed_description ORDER BY decl_date, detailed_description) FILTER (NOT is_before)
        AS first_description_after
FROM (SELECT *, decl_date < DATE '2024-07-30' AS is_before FROM old_history)
WHERE competitor IS NOT NULL AND models IS NOT NULL AND decl_date <> DATE '2024-07-30'
GROUP BY competitor, models
