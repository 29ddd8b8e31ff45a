-- The calendar month that ends on the latest accepted line.
SELECT (max(decl_day) - INTERVAL 1 MONTH)::DATE AS cutoff, max(decl_day) AS last_day
FROM screened_lines
WHERE status = 'ok'
