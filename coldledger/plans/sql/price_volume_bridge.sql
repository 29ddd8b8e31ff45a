WITH later AS (
    SELECT
        competitor, models, decl_year, quarter(decl_date)::INT AS decl_quarter,
        sum(total_euro_amount) AS euros,
        sum(quantity) AS pieces,
        sum(total_euro_amount) / sum(quantity) AS price
    FROM dated_history
    WHERE competitor IS NOT NULL AND models IS NOT NULL AND total_euro_amount IS NOT NULL
        AND quantity > 0 AND upper(trim(quantity_units, ' ')) IS DISTINCT FROM 'KGS'
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (decl_year + 1 AS decl_year) FROM later
)
SELECT
    competitor,
    decl_year,
    decl_quarter,
    (sum(later.euros) - sum(earlier.euros))::BIGINT AS euros_change,
    coalesce(sum((later.pieces - earlier.pieces) * earlier.price), 0) AS volume_effect,
    coalesce(sum((later.price - earlier.price) * later.pieces), 0) AS price_effect,
    coalesce(sum(later.euros) FILTER (earlier.euros IS NULL), 0)::BIGINT AS new_euros,
    coalesce(sum(earlier.euros) FILTER (later.euros IS NULL), 0)::BIGINT AS dropped_euros
FROM later FULL JOIN earlier USING (competitor, models, decl_year, decl_quarter)
GROUP BY 1, 2, 3
HAVING count(later.euros) > 0 AND count(earlier.euros) > 0
