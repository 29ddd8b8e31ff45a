WITH trade AS (
    SELECT * EXCLUDE (line_id, file_id, delivered_at, importer_company_code, decl_day, is_car_maker)
    FROM dated_lines
), cell AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM trade)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS column_type
    FROM (DESCRIBE declarations)
    WHERE column_name NOT IN ('line_id', 'file_id', 'delivered_at', 'importer_company_code')
)
SELECT
    column_name,
    column_type,
    count(text) AS filled_values,
    (SELECT count(*) FROM trade) - count(text) AS null_values,
    count(*) FILTER (trim(text, ' ') = '') AS blank_values,
    count(DISTINCT if(column_type = 'double' AND text = '-0.0', '0.0', text)) AS distinct_values,
    min(if(column_type = 'string', NULL, text)::DOUBLE) AS smallest,
    max(if(column_type = 'string', NULL, text)::DOUBLE) AS largest
FROM typed LEFT JOIN cell USING (column_name)
GROUP BY column_name, column_type
