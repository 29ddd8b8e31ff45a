SELECT
    line_id, decl_date, competitor, models, comp_types, comp_family, quantity,
    coalesce(quantity_units IN ('KGS', 'KGS '), false) AS by_weight,
    total_euro_amount, euros_unit_price
FROM labelled_lines
WHERE quantity_units = 'KGS' OR euros_unit_price IS NULL OR euros_unit_price > 90
