SELECT *
FROM (
    SELECT
        foreign_exporter,
        exporter.competitor,
        winner.alias_text,
        (
            SELECT count(DISTINCT rival.competitor) FROM competitor_aliases rival
            WHERE contains(foreign_exporter, rival.alias_text)
                AND rival.competitor <> exporter.competitor
        )::INT AS rival_count,
        NOT regexp_matches(
            foreign_exporter, '(^|[^A-Z])' || regexp_escape(winner.alias_text) || '([^A-Z]|$)'
        ) AS inside_word,
        line_count
    FROM exporter_totals exporter JOIN competitor_aliases winner USING (alias_id)
)
WHERE rival_count > 0 OR inside_word
