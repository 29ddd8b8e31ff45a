SELECT
    breakdown,
    within_competitor,
    label_text,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY breakdown, within_competitor) AS row_share,
    row_number() OVER (
        PARTITION BY breakdown, within_competitor ORDER BY count(*) DESC, label_text
    )::INT AS frequency_rank
FROM (
    SELECT 'comp_types', '', comp_types FROM import_history
    UNION ALL SELECT 'models', '', models FROM import_history
    UNION ALL SELECT 'competitor', '', competitor FROM import_history
    UNION ALL SELECT 'competitor_models', competitor, models FROM import_history
) labelled (breakdown, within_competitor, label_text)
WHERE within_competitor IS NOT NULL AND label_text IS NOT NULL
GROUP BY breakdown, within_competitor, label_text
