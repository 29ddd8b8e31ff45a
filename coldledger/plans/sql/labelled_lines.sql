-- The accepted lines that are no spares, labelled, before weight medians and price floor.
SELECT
    line_id, hs_code, match_text AS detailed_description, decl_day AS decl_date,
    upper(indian_importer) AS indian_importer, quantity_units, quantity,
    total_dollar_amount, usd_unit_price, total_rupees_amount, rupees_unit_price,
    trans_amount_foreign_currency, trans_unit_price_foreign_currency, currency,
    upper(foreign_exporter) AS foreign_exporter, product_description, importer_address,
    origin_country, total_euro_amount, euros_unit_price,
    matched.competitor, models, comp_types, comp_family
FROM screened_lines
JOIN prepare_descriptions USING (line_id)
JOIN match_models matched USING (line_id)
JOIN consolidate_types USING (line_id)
WHERE line_id IN (SELECT line_id FROM exclude_spares)
