SELECT
    year(decl_date)::INT AS decl_year,
    month(decl_date)::INT AS decl_month,
    competitor,
    comp_types,
    count(*) AS line_count,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount
FROM enrich_declarations
GROUP BY ALL
