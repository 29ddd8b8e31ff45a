-- A mean exactly one deviation away is not flagged; the rounding removes floating-point noise.
SELECT *
FROM join_period_stats
WHERE round(abs(quantity_mean_new - quantity_mean_old) - quantity_std_old, 8) > 0
    OR round(
        abs(total_dollar_amount_mean_new - total_dollar_amount_mean_old)
        - total_dollar_amount_std_old, 8
    ) > 0
