WITH outcome AS (
    SELECT review_id, CASE WHEN count(line.line_id) = 0 THEN 'no_line'
        ELSE coalesce(arg_min(comp_types, kept.line_id), 'dropped') END AS rule_outcome
    FROM reviewed_lines review
    LEFT JOIN dated_lines line
        ON line.decl_day = CASE WHEN regexp_full_match(review.decl_date, '\d{4}/\d{1,2}/\d{1,2}')
            THEN try_strptime(review.decl_date, '%Y/%m/%d')::DATE END
        AND line.hs_code IS NOT DISTINCT FROM review.hs_code
        AND line.total_rupees_amount IS NOT DISTINCT FROM review.total_rupees_amount
        AND upper(line.detailed_description) IS NOT DISTINCT FROM upper(review.detailed_description)
    LEFT JOIN enrich_declarations kept ON kept.line_id = line.line_id
    GROUP BY review_id
)
SELECT
    if(is_spare, 'spare', coalesce(reviewed_type, 'unlabelled')) AS hand_label,
    rule_outcome,
    count(*) AS review_count,
    coalesce(sum(total_rupees_amount), 0)::BIGINT AS total_rupees_amount
FROM reviewed_lines JOIN outcome USING (review_id)
GROUP BY 1, 2
