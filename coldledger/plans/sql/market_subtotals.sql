SELECT
    depth::INT AS depth_no,
    year(decl_date)::INT AS decl_year,
    if(depth >= 1, competitor, '') AS competitor,
    if(depth >= 2, comp_types, '') AS comp_types,
    if(depth >= 3, comp_family, '') AS comp_family,
    count(*) AS line_count,
    coalesce(sum(quantity), 0) AS quantity,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount,
    count(DISTINCT indian_importer) AS importers
FROM enrich_declarations, range(4) depths (depth)
GROUP BY 1, 2, 3, 4, 5
