WITH line AS (
    SELECT delivered_at::DATE AS delivery_date, decl_day, total_dollar_amount
    FROM dated_lines
    WHERE decl_day <= delivered_at::DATE
), marked AS (
    SELECT *, (
        SELECT max(decl_day) FROM line earlier WHERE earlier.delivery_date < line.delivery_date
    ) AS mark_before
    FROM line
)
SELECT
    delivery_date,
    mark_before,
    count(*) FILTER (mark_before IS NULL OR decl_day > mark_before) AS new_lines,
    count(*) FILTER (decl_day <= mark_before) AS late_lines,
    coalesce(sum(total_dollar_amount) FILTER (decl_day <= mark_before), 0)::BIGINT AS late_dollars
FROM marked
GROUP BY 1, 2
