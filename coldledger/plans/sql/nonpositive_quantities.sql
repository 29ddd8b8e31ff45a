SELECT * EXCLUDE (file_id, delivered_at, importer_company_code, decl_day, is_car_maker)
FROM dated_lines
WHERE NOT is_car_maker AND quantity <= 0
