WITH code AS (SELECT * FROM maker_rules WHERE rule_kind = 'known_code')
SELECT competitor, text AS detailed_description, count(*) AS row_count
FROM (SELECT competitor, coalesce(detailed_description, '') AS text FROM import_history) stored
WHERE competitor IN (SELECT competitor FROM code) AND NOT EXISTS (
    SELECT 1 FROM code WHERE code.competitor = stored.competitor AND contains(text, find_text)
)
GROUP BY ALL
