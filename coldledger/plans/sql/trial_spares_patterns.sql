-- Every pattern against every competitor's lines and reviews. DuckDB cannot look ahead or behind,
-- so two of the standing proposals are stated by what they mean.
WITH texts AS (
    SELECT foreign_exporter, detailed_description, true AS is_line, NULL::BOOLEAN AS is_spare
    FROM declarations
    UNION ALL
    SELECT foreign_exporter, detailed_description, false, is_spare FROM reviewed_lines
), classified AS (
    SELECT *, coalesce(
        (SELECT arg_min(competitor, alias_id) FROM competitor_aliases
         WHERE contains(upper(foreign_exporter), alias_text)), 'Other') AS competitor
    FROM texts
), steps AS (
    SELECT competitor, list([find_text, new_text] ORDER BY rule_no) AS rewrites
    FROM maker_rules WHERE rule_kind = 'rewrite' AND find_text <> '' GROUP BY competitor
), rewritten AS (
    SELECT *, list_reduce(
        list_concat([[upper(coalesce(detailed_description, ''))]], rewrites),
        lambda done, step: [replace(done[1], step[1], step[2])]
    )[1] AS text
    FROM classified LEFT JOIN steps USING (competitor)
), patterns AS (
    SELECT pattern AS tried, is_valid_pattern AS is_valid FROM catalog_rules WHERE pattern <> ''
    UNION
    SELECT unnest(['SEAL(.|\n)*KIT', '^((?!WITH)(.|\n))*KIT', '(S)E(?<=\1E)AL']), true
), outcomes AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN false
        WHEN tried = '^((?!WITH)(.|\n))*KIT' THEN contains(split_part(text, 'WITH', 1), 'KIT')
        WHEN tried = '(S)E(?<=\1E)AL' THEN contains(text, 'SEAL')
        ELSE regexp_matches(text, tried) END AS is_hit
    FROM rewritten, patterns
)
SELECT
    tried AS spares_pattern,
    competitor,
    is_valid,
    EXISTS (FROM model_catalog AS own
            WHERE own.company = competitor AND own.spares_pattern = tried) AS in_use,
    count(*) FILTER (is_hit AND is_line) AS matched_lines,
    count(*) FILTER (is_hit AND is_spare) AS spares_caught,
    count(*) FILTER (NOT is_hit AND is_spare) AS spares_missed,
    count(*) FILTER (is_hit AND NOT is_spare) AS compressors_hit
FROM outcomes
GROUP BY tried, competitor, is_valid
