SELECT *, euros_actual - euros_at_earlier_rate AS rate_effect
FROM (
    SELECT
        year(decl_day)::INT AS decl_year,
        month(decl_day)::INT AS decl_month,
        competitor,
        coalesce(sum(total_euro_amount), 0)::BIGINT AS euros_actual,
        coalesce(sum(trunc(total_dollar_amount / earlier.usd_per_eur)::BIGINT), 0)::BIGINT
            AS euros_at_earlier_rate
    FROM screened_lines
    JOIN classify_competitors USING (line_id)
    JOIN fill_daily_rates earlier ON rate_date = (decl_day - INTERVAL 12 MONTH)::DATE
    WHERE status = 'ok'
    GROUP BY ALL
)
