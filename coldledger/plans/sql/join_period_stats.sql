-- Without a dated history, the batch's own last three months are the baseline.
WITH daily AS (
    SELECT
        competitor, models, decl_date,
        coalesce(sum(quantity), 0) AS pieces,
        coalesce(sum(total_dollar_amount), 0) AS dollars
    FROM enriched_batches
    WHERE batch = 'new'
    GROUP BY ALL
), baseline AS (
    SELECT * FROM drift_baseline
    UNION ALL
    SELECT competitor, models, avg(pieces), stddev_samp(pieces), avg(dollars), stddev_samp(dollars)
    FROM daily
    WHERE NOT EXISTS (SELECT 1 FROM dated_history)
        AND decl_date > (SELECT max(decl_date) - INTERVAL 3 MONTH FROM daily)
    GROUP BY competitor, models
)
SELECT baseline.*, avg(pieces) AS quantity_mean_new, avg(dollars) AS total_dollar_amount_mean_new
FROM baseline JOIN daily USING (competitor, models)
GROUP BY ALL
