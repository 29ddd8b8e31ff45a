SELECT
    line_id,
    decl_day AS decl_date,
    row_number() OVER (ORDER BY decl_day NULLS LAST, line_id) AS position_no
FROM dated_lines
