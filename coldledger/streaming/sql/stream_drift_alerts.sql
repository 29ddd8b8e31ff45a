SELECT
    year(decl_date)::INT AS decl_year,
    month(decl_date)::INT AS decl_month,
    competitor,
    models,
    avg(total_dollar_amount) AS mean_new,
    total_dollar_amount_mean_old AS mean_old,
    total_dollar_amount_std_old AS std_old
FROM stream_daily_totals JOIN drift_baseline USING (competitor, models)
WHERE decl_date > (SELECT max(decl_date) FROM dated_history)
GROUP BY ALL
HAVING round(abs(mean_new - mean_old) - std_old, 8) > 0
