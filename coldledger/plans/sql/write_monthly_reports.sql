-- Empty text becomes an empty cell.
SELECT
    decl_year,
    decl_month,
    nullif(competitor, '') AS competitor,
    nullif(comp_types, '') AS comp_types,
    nullif(comp_family, '') AS comp_family,
    nullif(models, '') AS models,
    nullif(indian_importer, '') AS indian_importer,
    nullif(detailed_description, '') AS detailed_description,
    total_dollar_amount, usd_unit_price, total_euro_amount, euros_unit_price,
    total_rupees_amount, rupees_unit_price, quantity,
    nullif(currency, '') AS currency
FROM dated_history
