-- Every declaration with its parsed day, null unless the date is a real day written yyyy/M/d.
SELECT
    * REPLACE (
        if(isfinite(trans_amount_foreign_currency), trans_amount_foreign_currency, NULL)
            AS trans_amount_foreign_currency,
        if(isfinite(trans_unit_price_foreign_currency), trans_unit_price_foreign_currency, NULL)
            AS trans_unit_price_foreign_currency
    ),
    CASE WHEN regexp_full_match(decl_date, '\d{4}/\d{1,2}/\d{1,2}') AND decl_date NOT LIKE '0000%'
         THEN try_strptime(decl_date, '%Y/%m/%d')::DATE END AS decl_day,
    regexp_matches(
        upper(coalesce(foreign_exporter, '')), 'MERCEDES|DAIMLER|VOLVO|TOYOTA|FORD|HYUNDAI|JAGUAR'
    ) AS is_car_maker
FROM declarations
