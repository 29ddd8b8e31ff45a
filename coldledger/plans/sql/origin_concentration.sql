WITH origins AS (
    SELECT
        decl_year, competitor, nullif(upper(trim(origin_country, ' ')), '') AS origin,
        sum(total_euro_amount) AS euros
    FROM dated_history
    WHERE competitor IS NOT NULL AND total_euro_amount > 0
    GROUP BY ALL
), shares AS (
    SELECT *, CASE WHEN origin IS NOT NULL
        THEN euros / sum(euros) OVER (PARTITION BY decl_year, competitor, origin IS NULL)
    END AS share
    FROM origins
)
SELECT
    decl_year,
    competitor,
    sum(if(origin IS NULL, euros, 0)) / sum(euros) AS unknown_share,
    count(origin)::INT AS countries,
    first(origin ORDER BY share DESC NULLS LAST, origin) AS top_origin,
    max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY decl_year, competitor
