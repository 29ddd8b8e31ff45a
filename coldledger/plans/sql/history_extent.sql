SELECT
    count(*) AS dated_rows,
    (SELECT count(*) FROM import_history) - count(*) AS undated_rows,
    min(decl_date) AS first_date,
    max(decl_date) AS last_date,
    month(max(decl_date)) || '_' || year(max(decl_date)) AS report_label
FROM dated_history
