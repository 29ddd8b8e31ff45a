SELECT
    competitor,
    models,
    avg(quantity) AS quantity_mean_old,
    stddev_samp(quantity) AS quantity_std_old,
    avg(total_dollar_amount) AS total_dollar_amount_mean_old,
    stddev_samp(total_dollar_amount) AS total_dollar_amount_std_old
FROM history_daily_totals
WHERE decl_date > (SELECT max(decl_date) - INTERVAL 3 MONTH FROM dated_history)
GROUP BY competitor, models
