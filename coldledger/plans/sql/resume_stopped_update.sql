-- The monthly totals after two undisturbed updates.
SELECT
    decl_year,
    decl_month,
    count(*) AS stored_rows,
    coalesce(sum(quantity), 0) AS quantity,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount
FROM (
    SELECT * FROM old_history
    UNION
    SELECT * EXCLUDE (batch) FROM enriched_batches WHERE batch IN ('first', 'second')
)
GROUP BY decl_year, decl_month
