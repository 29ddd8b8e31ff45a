SELECT
    hs_code,
    count(*) AS line_count,
    count(*) FILTER (competitor = 'Other') AS other_lines,
    count(DISTINCT named.foreign_exporter) FILTER (competitor = 'Other') AS other_exporters
FROM dated_lines JOIN classify_competitors named USING (line_id)
WHERE NOT is_car_maker AND coalesce(quantity > 0, true) AND hs_code IS NOT NULL
GROUP BY hs_code
