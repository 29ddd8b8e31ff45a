SELECT
    competitor,
    comp_types,
    count(*) AS weight_lines,
    coalesce(sum(quantity), 0)::BIGINT AS declared_quantity,
    median(quantity) AS median_quantity,
    count(*) FILTER (quantity_units = 'KGS' OR euros_unit_price IS NULL OR euros_unit_price > 90)
        AS kept_lines
FROM labelled_lines
WHERE quantity_units IN ('KGS', 'KGS ')
GROUP BY ALL
