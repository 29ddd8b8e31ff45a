SELECT
    decl_year,
    decl_month,
    count(*) AS stored_rows,
    count(*) FILTER (
        new_total IS DISTINCT FROM total_euro_amount OR new_price IS DISTINCT FROM euros_unit_price
    ) AS changed_rows,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS euros_before,
    coalesce(sum(new_total), 0)::BIGINT AS euros_after
FROM (
    SELECT
        *,
        if(usd_per_eur IS NULL, total_euro_amount, trunc(total_dollar_amount / usd_per_eur)::BIGINT)
            AS new_total,
        if(usd_per_eur IS NULL, euros_unit_price, trunc(usd_unit_price / usd_per_eur)::BIGINT)
            AS new_price
    FROM dated_history LEFT JOIN fill_daily_rates ON rate_date = decl_date
)
GROUP BY decl_year, decl_month
