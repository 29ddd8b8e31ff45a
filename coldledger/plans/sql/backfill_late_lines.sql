WITH inserted AS (
    SELECT * EXCLUDE (batch) FROM enriched_batches WHERE batch = 'late'
    EXCEPT
    SELECT * FROM old_history
)
SELECT
    decl_year,
    decl_month,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_inserted,
    count(*) AS rows_after,
    coalesce(sum(total_euro_amount) FILTER (is_new), 0)::BIGINT AS euros_inserted
FROM (SELECT false AS is_new, * FROM old_history UNION ALL SELECT true, * FROM inserted)
GROUP BY decl_year, decl_month
