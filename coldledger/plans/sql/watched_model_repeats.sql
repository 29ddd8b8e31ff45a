SELECT *, copies / sum(copies) OVER () AS row_share
FROM (
    SELECT *, count(*) AS copies
    FROM (SELECT * FROM history_rows WHERE COLUMNS(*) IS NOT NULL) stored
    WHERE EXISTS (
        SELECT 1 FROM maker_rules rule
        WHERE rule_kind = 'watch_model' AND rule.competitor = stored.competitor
            AND contains(models, find_text)
    )
    GROUP BY ALL
)
