WITH passed AS (
    SELECT 1 AS stage_no, line_id FROM declarations
    UNION ALL SELECT 2, line_id FROM screened_lines WHERE status <> 'bad_date'
    UNION ALL SELECT 3, line_id FROM screened_lines WHERE status NOT IN ('bad_date', 'car_maker')
    UNION ALL SELECT 4, line_id FROM screened_lines WHERE status IN ('bad_quantity', 'ok')
    UNION ALL SELECT 5, line_id FROM screened_lines WHERE status = 'ok'
    UNION ALL SELECT 6, line_id FROM screened_lines JOIN classify_competitors USING (line_id)
        WHERE status = 'ok' AND competitor IN (SELECT company FROM model_catalog)
    UNION ALL SELECT 7, line_id FROM exclude_spares
    UNION ALL SELECT 8, line_id FROM enrich_declarations
), stage (stage_no, stage_name) AS (
    VALUES (1, 'read'), (2, 'dated'), (3, 'not_car'), (4, 'rated'), (5, 'positive'),
           (6, 'in_catalog'), (7, 'not_spares'), (8, 'above_floor')
)
SELECT
    stage_no,
    stage_name,
    count(line_id) AS lines_left,
    coalesce(lag(count(line_id)) OVER (ORDER BY stage_no) - count(line_id), 0) AS lines_dropped,
    coalesce(sum(total_dollar_amount), 0)::BIGINT AS dollars_left
FROM stage LEFT JOIN passed USING (stage_no) LEFT JOIN declarations USING (line_id)
GROUP BY stage_no, stage_name
