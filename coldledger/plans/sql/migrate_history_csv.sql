-- CSV cannot tell empty text from null.
SELECT * REPLACE (
    nullif(indian_importer, '') AS indian_importer,
    nullif(quantity_units, '') AS quantity_units,
    nullif(currency, '') AS currency,
    nullif(foreign_exporter, '') AS foreign_exporter,
    nullif(product_description, '') AS product_description,
    nullif(importer_address, '') AS importer_address,
    nullif(competitor, '') AS competitor,
    nullif(models, '') AS models,
    nullif(comp_types, '') AS comp_types,
    nullif(comp_family, '') AS comp_family
)
FROM old_history
