-- The history rows with a valid date, from which year and month are taken.
SELECT * EXCLUDE (day)
    REPLACE (day AS decl_date, year(day)::INT AS decl_year, month(day)::INT AS decl_month)
FROM (
    SELECT *, try_strptime(decl_date, '%Y-%m-%d')::DATE AS day
    FROM history_rows
    WHERE regexp_full_match(decl_date, '\d{4}-\d{2}-\d{2}') AND decl_date NOT LIKE '0000%'
)
WHERE day IS NOT NULL
