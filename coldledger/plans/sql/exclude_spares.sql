SELECT line_id, competitor, euros_unit_price
FROM screened_lines JOIN classify_competitors USING (line_id)
WHERE status = 'ok'
    AND competitor IN (SELECT company FROM model_catalog)
    AND line_id NOT IN (SELECT line_id FROM spares_hits)
