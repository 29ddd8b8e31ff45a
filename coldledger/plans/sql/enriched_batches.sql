-- The batches of the history jobs as history rows, each enriched on its own.
WITH bounds AS (
    SELECT
        (SELECT coalesce(max(decl_date), '-infinity') FROM dated_history) AS mark,
        (SELECT date_trunc('year', max(delivered_at)) FROM declarations) AS new_year,
        *
    FROM replay_window
), line AS (
    SELECT *, quantity_units = 'KGS' OR coalesce(euros_unit_price > 90, true) AS is_kept
    FROM labelled_lines
), first_update AS (
    SELECT line.* FROM line JOIN declarations USING (line_id), bounds
    WHERE line.decl_date > mark AND delivered_at < new_year
), member AS (
    SELECT 'new' AS batch, line.* FROM line, bounds WHERE decl_date > mark
    UNION ALL SELECT 'late', line.* FROM line, bounds WHERE decl_date <= mark
    UNION ALL SELECT 'replay', line.* FROM line, bounds
        WHERE decl_date > cutoff AND decl_date <= last_day
    UNION ALL SELECT 'first', * FROM first_update
    UNION ALL SELECT 'second', line.* FROM line, bounds
        WHERE decl_date > greatest(mark, (SELECT max(decl_date) FROM first_update WHERE is_kept))
)
SELECT
    * EXCLUDE (line_id, is_kept) REPLACE (
        if(quantity_units IN ('KGS', 'KGS '), median(quantity) OVER alike, quantity) AS quantity,
        coalesce(origin_country, '') AS origin_country
    ),
    year(decl_date)::INT AS decl_year,
    month(decl_date)::INT AS decl_month
FROM member
WINDOW alike AS (PARTITION BY batch, competitor, comp_types, quantity_units IN ('KGS', 'KGS '))
QUALIFY is_kept
