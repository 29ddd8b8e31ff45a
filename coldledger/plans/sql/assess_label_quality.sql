SELECT
    *,
    row_number() OVER (ORDER BY unknown_type_ratio DESC NULLS LAST, competitor)::INT AS type_rank
FROM (
    SELECT
        competitor,
        count(*) AS shipments,
        count(*) / sum(count(*)) OVER () AS shipment_share,
        100 * count(*) FILTER (models = 'Unknown_Model') / count(*) AS unknown_model_pct,
        nullif(count(*) FILTER (comp_types = 'Unknown Type'), 0) / count(*) AS unknown_type_ratio
    FROM import_history
    WHERE competitor <> 'Other'
    GROUP BY competitor
)
