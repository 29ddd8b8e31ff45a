WITH days AS (
    SELECT * EXCLUDE (decl_date, decl_year, decl_month) REPLACE (
            coalesce(detailed_description, '') AS detailed_description,
            coalesce(origin_country, '') AS origin_country
        ),
        trim(coalesce(decl_date, ''), ' ') = '' AS is_blank,
        CASE WHEN decl_date NOT LIKE '0000%' AND regexp_full_match(
            decl_date, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'
        ) THEN try_strptime(decl_date[:10], '%Y-%m-%d')::DATE END AS day
    FROM history_rows
), sets AS (
    SELECT *, count(*) AS copies FROM days GROUP BY ALL
)
SELECT
    coalesce(strftime(day, '%Y-%m'), '') AS history_month,
    CASE WHEN is_blank THEN 'no_date' WHEN day IS NULL THEN 'bad_date'
         WHEN copy_no = 0 THEN 'stored' ELSE 'repeat' END AS outcome,
    count(*) AS row_count,
    coalesce(sum(total_euro_amount), 0)::BIGINT AS total_euro_amount
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM sets)
GROUP BY ALL
