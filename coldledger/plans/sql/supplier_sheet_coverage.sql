SELECT
    sheet_supplier,
    competitor,
    sum(line_count)::BIGINT AS line_count,
    sum(total_dollar_amount)::BIGINT AS total_dollar_amount
FROM (
    SELECT *, coalesce((
        SELECT arg_min(supplier, column_no) FROM load_supplier_aliases
        WHERE contains(foreign_exporter, nullif(upper(trim(alias_text, ' ')), ''))
    ), 'Other') AS sheet_supplier
    FROM exporter_totals
)
GROUP BY sheet_supplier, competitor
