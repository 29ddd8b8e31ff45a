-- Every history row, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(quantity), quantity, NULL) AS quantity,
    if(isfinite(trans_amount_foreign_currency), trans_amount_foreign_currency, NULL)
        AS trans_amount_foreign_currency,
    if(isfinite(trans_unit_price_foreign_currency), trans_unit_price_foreign_currency, NULL)
        AS trans_unit_price_foreign_currency
)
FROM import_history
