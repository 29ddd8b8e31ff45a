-- Lines and dollars per upper-cased exporter, with its competitor and winning alias.
SELECT
    named.foreign_exporter, competitor, alias_id,
    count(*) AS line_count,
    coalesce(sum(total_dollar_amount), 0)::BIGINT AS total_dollar_amount
FROM declarations JOIN classify_competitors named USING (line_id)
GROUP BY 1, 2, 3
