-- The catalog with its defaults filled in, its labels, and whether each pattern compiles.
SELECT
    *,
    coalesce(model_details, '') AS details,
    coalesce(spares_pattern, '') AS pattern,
    if(isfinite(min_unit_price), min_unit_price, 0) AS minimum,
    nullif(model_family, '') || if(details = '', '', '...' || details) AS model_label,
    try(regexp_matches('', pattern)) IS NOT NULL AS is_valid_pattern
FROM model_catalog
