SELECT * EXCLUDE (file_id, delivered_at, importer_company_code, decl_day, is_car_maker)
    REPLACE (decl_day AS decl_date, coalesce(detailed_description, '') AS detailed_description)
FROM dated_lines
WHERE NOT is_car_maker
    AND decl_day > (SELECT coalesce(max(decl_date), '-infinity') FROM dated_history)
