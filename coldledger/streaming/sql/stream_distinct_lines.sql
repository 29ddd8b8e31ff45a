SELECT DISTINCT
    * EXCLUDE (line_id, file_id, delivered_at, importer_company_code, decl_day, is_car_maker)
    REPLACE (
        decl_day AS decl_date,
        coalesce(detailed_description, '') AS detailed_description,
        coalesce(origin_country, '') AS origin_country
    )
FROM dated_lines
WHERE decl_day IS NOT NULL
