SELECT
    decl_date,
    replayed,
    count(*) AS stored_rows,
    coalesce(sum(quantity), 0) AS quantity,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount
FROM (
    SELECT false AS replayed, kept.* FROM merged_history kept, replay_window
    WHERE last_day IS NULL OR decl_date <= cutoff OR decl_date > last_day
    UNION
    SELECT true, * EXCLUDE (batch) FROM enriched_batches WHERE batch = 'replay'
)
GROUP BY decl_date, replayed
