SELECT line_id, decl_day AS decl_date, status FROM screened_lines
