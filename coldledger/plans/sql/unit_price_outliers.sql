WITH centred AS (
    SELECT
        line_id, competitor, models, euros_unit_price,
        median(euros_unit_price) OVER (PARTITION BY competitor, models) AS median_price
    FROM enrich_declarations
    WHERE euros_unit_price IS NOT NULL AND models NOT IN ('Unknown_Model', 'Unknown_Company')
        AND upper(trim(quantity_units, ' ')) IS DISTINCT FROM 'KGS'
)
SELECT *, median(abs(euros_unit_price - median_price)) OVER model AS median_deviation
FROM centred
WINDOW model AS (PARTITION BY competitor, models)
QUALIFY count(*) OVER model >= 10 AND median_deviation > 0
    AND abs(euros_unit_price - median_price) > 5 * median_deviation
