SELECT
    decl_year,
    decl_month,
    count(*) AS line_count,
    avg((days <= 30)::INT) AS within_30_days,
    avg((days <= 90)::INT) AS within_90_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS lag_p95,
    max(days) AS lag_max
FROM (
    SELECT
        year(decl_day)::INT AS decl_year,
        month(decl_day)::INT AS decl_month,
        (delivered_at::DATE - decl_day)::INT AS days
    FROM dated_lines
)
WHERE days >= 0
GROUP BY decl_year, decl_month
