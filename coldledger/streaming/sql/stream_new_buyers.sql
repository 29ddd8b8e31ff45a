SELECT
    competitor,
    buyer AS indian_importer,
    min(decl_date) AS first_date,
    count(*) AS line_count,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount
FROM (SELECT *, trim(indian_importer, ' ') AS buyer FROM enrich_declarations) line
WHERE buyer <> '' AND NOT EXISTS (
    SELECT 1 FROM import_history known
    WHERE known.competitor = line.competitor AND upper(trim(known.indian_importer, ' ')) = buyer
)
GROUP BY 1, 2
