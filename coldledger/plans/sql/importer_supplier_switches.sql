WITH main AS (
    SELECT * FROM yearly_purchases
    WHERE competitor <> 'Other'
    QUALIFY row_number() OVER (
        PARTITION BY indian_importer, decl_year ORDER BY euros DESC, competitor
    ) = 1
)
SELECT
    later.decl_year,
    earlier.competitor AS from_competitor,
    later.competitor AS to_competitor,
    count(*) AS importers,
    sum(later.euros)::BIGINT AS euros
FROM main later JOIN main earlier USING (indian_importer)
WHERE later.decl_year = earlier.decl_year + 1
GROUP BY 1, 2, 3
