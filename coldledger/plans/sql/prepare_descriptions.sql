-- Each list of replacements is folded over the text, which travels as the first of a pair.
WITH steps AS (
    SELECT
        competitor,
        list([find_text, new_text] ORDER BY rule_no) FILTER (rule_kind = 'rewrite') AS rewrites,
        list([find_text, new_text] ORDER BY rule_no) FILTER (rule_kind = 'underscore')
            AS underscores
    FROM maker_rules
    WHERE find_text <> ''
    GROUP BY competitor
), texts AS (
    SELECT
        line_id, competitor, rewrites, underscores,
        upper(coalesce(detailed_description, '')) AS text
    FROM declarations JOIN classify_competitors USING (line_id) LEFT JOIN steps USING (competitor)
), rewritten AS (
    SELECT *, list_reduce(
        list_concat([[text]], rewrites), lambda done, step: [replace(done[1], step[1], step[2])]
    )[1] AS rewritten_text
    FROM texts
)
SELECT
    line_id,
    competitor,
    CASE WHEN contains(text, 'RECIP') THEN 'Recip'
         WHEN contains(text, 'SCROLL') THEN 'Scroll'
         WHEN contains(text, 'SCREW') THEN 'Screw'
         WHEN contains(text, 'ROTARY') THEN 'Rotary'
         ELSE '' END AS keyword_type,
    rewritten_text,
    list_reduce(
        list_concat([[rewritten_text]], underscores),
        lambda done, step: [replace(done[1], step[1], step[2])]
    )[1] AS match_text
FROM rewritten
