SELECT * REPLACE (
    if(quantity_units IN ('KGS', 'KGS '), median(quantity) OVER alike, quantity) AS quantity
)
FROM labelled_lines
WINDOW alike AS (PARTITION BY competitor, comp_types, quantity_units IN ('KGS', 'KGS '))
QUALIFY quantity_units = 'KGS' OR euros_unit_price IS NULL OR euros_unit_price > 90
