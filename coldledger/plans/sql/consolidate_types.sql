SELECT line_id, catalog_type, keyword_type, CASE
    WHEN glued IS NULL OR glued IN ('', ' ') THEN 'Unknown Type'
    ELSE regexp_replace(
        glued,
        '^(?:(Recip|Screw|Scroll)(?:Recip|Screw|Scroll|Rotary)'
            || '|(Open-type|ACP)(?:Recip|Screw|Scroll))$',
        '\1\2'
    )
END AS comp_types
FROM (
    SELECT line_id, catalog_type, keyword_type, catalog_type || keyword_type AS glued
    FROM match_models JOIN prepare_descriptions USING (line_id)
)
