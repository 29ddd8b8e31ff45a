-- Each line's words that are not in the lexicon. Underscored texts are a single word.
WITH split AS (
    SELECT line_id, competitor, if(
        competitor IN (SELECT competitor FROM maker_rules WHERE rule_kind = 'underscore'),
        [match_text],
        regexp_split_to_array(match_text, '[\t-\r\x{85}\p{Z}]+')
    ) AS tokens
    FROM prepare_descriptions
    WHERE competitor <> 'Other'
)
SELECT *
FROM (
    SELECT line_id, competitor, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token
    FROM split
)
WHERE token <> '' AND token NOT IN (SELECT word FROM lexicon)
