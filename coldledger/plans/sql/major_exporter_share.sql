WITH line AS (
    SELECT hs_code, EXISTS (
        SELECT 1 FROM maker_rules
        WHERE rule_kind = 'major_name' AND contains(upper(foreign_exporter), upper(find_text))
    ) AS is_major
    FROM dated_lines
    WHERE NOT is_car_maker AND coalesce(quantity > 0, true)
)
SELECT
    tariff_scope,
    count(is_major) AS line_count,
    count(*) FILTER (is_major) AS major_lines,
    avg(is_major::INT) AS major_share
FROM (VALUES ('all'), ('84143000'), ('84148011')) scope (tariff_scope)
LEFT JOIN line ON tariff_scope = 'all' OR tariff_scope = hs_code::VARCHAR
GROUP BY tariff_scope
