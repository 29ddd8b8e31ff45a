-- Each calendar day with the latest usable rate up to it, else the first usable rate of all.
WITH usable AS (
    SELECT * FROM fx_rates WHERE isfinite(usd_per_eur) AND usd_per_eur > 0
), calendar AS (
    SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS day
    FROM fx_rates
), quoted AS (
    SELECT day, coalesce(
        (SELECT max(rate_date) FROM usable WHERE rate_date <= day),
        (SELECT min(rate_date) FROM usable)
    ) AS quoted_on
    FROM calendar
)
SELECT day AS rate_date, usd_per_eur, quoted_on
FROM quoted LEFT JOIN usable ON usable.rate_date = quoted_on
