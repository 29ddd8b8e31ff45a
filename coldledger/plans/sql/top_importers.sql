SELECT
    decl_year,
    competitor,
    row_number() OVER ranked::INT AS importer_rank,
    indian_importer,
    euros,
    euros / nullif(sum(euros) OVER whole, 0) AS euro_share,
    sum(euros) OVER ranked / nullif(sum(euros) OVER whole, 0) AS cumulative_share
FROM yearly_purchases
WINDOW whole AS (PARTITION BY decl_year, competitor),
    ranked AS (PARTITION BY decl_year, competitor ORDER BY euros DESC, indian_importer)
QUALIFY importer_rank <= 10
