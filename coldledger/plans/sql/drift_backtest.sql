WITH daily AS (
    SELECT *, date_trunc('month', decl_date) AS month FROM history_daily_totals
), batch AS (
    SELECT competitor, models, month, avg(quantity) AS pieces, avg(total_dollar_amount) AS dollars
    FROM daily
    GROUP BY ALL
), compared AS (
    SELECT
        competitor,
        batch.month,
        round(abs(pieces - avg(quantity)) - stddev_samp(quantity), 8) > 0 AS in_quantity,
        round(abs(dollars - avg(total_dollar_amount)) - stddev_samp(total_dollar_amount), 8) > 0
            AS in_dollars
    FROM batch JOIN daily USING (competitor, models)
    WHERE daily.month < batch.month AND daily.month >= batch.month - INTERVAL 3 MONTH
    GROUP BY competitor, models, batch.month, pieces, dollars
    HAVING count(*) >= 2
)
SELECT
    year(month)::INT AS decl_year,
    month(month)::INT AS decl_month,
    competitor,
    count(*) AS compared_models,
    count(*) FILTER (in_quantity) AS quantity_drifts,
    count(*) FILTER (in_dollars) AS dollar_drifts,
    count(*) FILTER (in_quantity OR in_dollars) AS flagged_models
FROM compared
GROUP BY ALL
