WITH glued AS (
    SELECT line_id, matched.competitor, models, comp_family, catalog_type || keyword_type AS kind
    FROM match_models_by_token matched JOIN prepare_descriptions USING (line_id)
), typed AS (
    SELECT * REPLACE (CASE
        WHEN kind IS NULL OR kind IN ('', ' ') THEN 'Unknown Type'
        WHEN regexp_full_match(kind, '(Recip|Screw|Scroll)(Recip|Screw|Scroll|Rotary)')
            OR regexp_full_match(kind, '(Open-type|ACP)(Recip|Screw|Scroll)')
            THEN regexp_extract(kind, '^(Recip|Screw|Scroll|Open-type|ACP)')
        ELSE kind
    END AS kind)
    FROM glued
), line AS (
    SELECT labelled.* REPLACE (
        typed.models AS models,
        typed.comp_family AS comp_family,
        if(EXISTS (
            SELECT 1 FROM maker_rules rule
            WHERE rule_kind = 'void_type' AND rule.competitor = typed.competitor
                AND find_text = kind
        ), 'Unknown Type', kind) AS comp_types
    )
    FROM labelled_lines labelled JOIN typed USING (line_id)
)
SELECT
    * REPLACE (
        trunc(coalesce(
            if(quantity_units IN ('KGS', 'KGS '), median(quantity) OVER alike, quantity), 0
        ))::BIGINT AS quantity,
        trunc(coalesce(trans_amount_foreign_currency, 0))::BIGINT AS trans_amount_foreign_currency,
        trunc(coalesce(trans_unit_price_foreign_currency, 0))::BIGINT
            AS trans_unit_price_foreign_currency,
        '' AS origin_country
    ),
    year(decl_date)::INT AS decl_year,
    month(decl_date)::INT AS decl_month
FROM line
WINDOW alike AS (PARTITION BY competitor, comp_types, quantity_units IN ('KGS', 'KGS '))
QUALIFY quantity_units IN ('KGS', 'KGS ') OR euros_unit_price IS NULL OR euros_unit_price > 90
