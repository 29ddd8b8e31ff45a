-- The alias with the lowest id that occurs in the upper-cased exporter gives the competitor.
SELECT
    line_id,
    upper(any_value(foreign_exporter)) AS foreign_exporter,
    coalesce(arg_min(competitor, alias_id), 'Other') AS competitor,
    min(alias_id) AS alias_id
FROM declarations LEFT JOIN competitor_aliases ON contains(upper(foreign_exporter), alias_text)
GROUP BY line_id
