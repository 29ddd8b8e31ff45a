-- Without a dated history, the batch's own last three months are the baseline.
WITH fresh AS (
    SELECT competitor, models, indian_importer, decl_date, quantity, total_dollar_amount AS dollars
    FROM enriched_batches WHERE batch = 'new'
), earlier AS (
    SELECT competitor, models, indian_importer, decl_date, quantity, total_dollar_amount
    FROM dated_history
    UNION ALL
    SELECT * FROM fresh WHERE NOT EXISTS (SELECT 1 FROM dated_history)
), sides AS (
    SELECT *, true AS is_new FROM fresh
    UNION ALL
    SELECT *, false FROM earlier
    WHERE decl_date > (SELECT max(decl_date) - INTERVAL 3 MONTH FROM earlier)
), flagged AS (
    SELECT *, count(DISTINCT decl_date) OVER (PARTITION BY competitor, models, is_new) AS days
    FROM sides SEMI JOIN check_batch_drift USING (competitor, models)
)
SELECT
    competitor, models,
    upper(trim(coalesce(indian_importer, ''), ' ')) AS importer,
    CASE WHEN bool_and(is_new) THEN 'new' WHEN bool_or(is_new) THEN 'both' ELSE 'gone' END
        AS buyer_status,
    coalesce(sum(quantity / days) FILTER (NOT is_new), 0) AS daily_quantity_old,
    coalesce(sum(quantity / days) FILTER (is_new), 0) AS daily_quantity_new,
    coalesce(sum(dollars / days) FILTER (NOT is_new), 0) AS daily_dollars_old,
    coalesce(sum(dollars / days) FILTER (is_new), 0) AS daily_dollars_new
FROM flagged
GROUP BY ALL
