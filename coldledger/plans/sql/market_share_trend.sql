WITH shipped AS (
    SELECT competitor, date_trunc('month', decl_date) AS month, total_euro_amount
    FROM dated_history
    WHERE competitor <> 'Other'
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM shipped
), grid AS (
    SELECT * FROM (SELECT DISTINCT competitor FROM shipped), calendar
), series AS (
    SELECT *, sum(euros) OVER (PARTITION BY month) AS market
    FROM (
        SELECT competitor, month, coalesce(sum(total_euro_amount), 0)::BIGINT AS euros
        FROM grid LEFT JOIN shipped USING (competitor, month)
        GROUP BY ALL
    )
)
SELECT
    competitor,
    year(now.month)::INT AS decl_year,
    month(now.month)::INT AS decl_month,
    now.euros,
    now.euros / nullif(now.market, 0) AS market_share,
    sum(past.euros) FILTER (age < 12) / nullif(sum(past.market) FILTER (age < 12), 0)
        AS trailing_share,
    max(past.euros / nullif(past.market, 0)) FILTER (age = 12) AS share_year_ago
FROM series now JOIN series past USING (competitor), range(13) ages (age)
WHERE age = date_diff('month', past.month, now.month)
GROUP BY competitor, now.month, now.euros, now.market
