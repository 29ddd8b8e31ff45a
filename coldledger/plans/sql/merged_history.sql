-- The history after one update with the declarations.
SELECT * FROM old_history
UNION
SELECT * EXCLUDE (batch) FROM enriched_batches WHERE batch = 'new'
