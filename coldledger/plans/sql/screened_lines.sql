-- Every declaration with its rate, its euro amounts and the first check that it fails.
SELECT
    line.*,
    usd_per_eur,
    trunc(total_dollar_amount / usd_per_eur)::BIGINT AS total_euro_amount,
    trunc(usd_unit_price / usd_per_eur)::BIGINT AS euros_unit_price,
    CASE WHEN decl_day IS NULL THEN 'bad_date'
         WHEN is_car_maker THEN 'car_maker'
         WHEN usd_per_eur IS NULL THEN 'no_rate'
         WHEN quantity <= 0 THEN 'bad_quantity'
         ELSE 'ok' END AS status
FROM dated_lines line LEFT JOIN fill_daily_rates ON rate_date = decl_day
