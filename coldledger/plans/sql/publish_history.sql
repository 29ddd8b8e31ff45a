WITH new_rows AS (SELECT * EXCLUDE (batch) FROM enriched_batches WHERE batch = 'new')
SELECT
    decl_year,
    decl_month,
    count(*) FILTER (side = 'old') AS old_rows,
    count(*) FILTER (side = 'batch') AS batch_rows,
    count(*) FILTER (side = 'stored') AS stored_rows,
    coalesce(sum(total_euro_amount) FILTER (side = 'stored'), 0)::BIGINT AS stored_euros,
    (SELECT month(max(decl_date)) || '_' || year(max(decl_date)) FROM new_rows) AS report_label
FROM (
    SELECT 'old' AS side, * FROM old_history
    UNION ALL SELECT 'batch', * FROM new_rows
    UNION ALL SELECT 'stored', * FROM merged_history
)
GROUP BY decl_year, decl_month
