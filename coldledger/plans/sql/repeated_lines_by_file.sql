SELECT
    file_id,
    count(*) FILTER (copy_no = 1) AS original_lines,
    count(*) FILTER (copy_no > 1 AND first_file = file_id) AS same_file_repeats,
    count(*) FILTER (first_file <> file_id) AS redelivered_lines,
    coalesce(sum(total_dollar_amount) FILTER (copy_no > 1), 0)::BIGINT AS repeated_dollars
FROM (
    SELECT *, row_number() OVER copies AS copy_no, first(file_id) OVER copies AS first_file
    FROM dated_lines
    WINDOW copies AS (
        PARTITION BY hs_code, detailed_description, decl_date, indian_importer, quantity_units,
            quantity, total_dollar_amount, usd_unit_price, total_rupees_amount, rupees_unit_price,
            trans_amount_foreign_currency, trans_unit_price_foreign_currency, currency,
            foreign_exporter, product_description, importer_address, origin_country
        ORDER BY delivered_at, line_id
    )
)
GROUP BY file_id
