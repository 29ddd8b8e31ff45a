-- The dated history as merges compare it.
SELECT * REPLACE (
    coalesce(detailed_description, '') AS detailed_description,
    coalesce(origin_country, '') AS origin_country
)
FROM dated_history
