WITH cell AS (
    SELECT sheet_row, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS text
    FROM supplier_sheet
)
SELECT
    column_no,
    row_number() OVER (PARTITION BY column_no ORDER BY body.sheet_row)::INT AS alias_no,
    head.text AS supplier,
    body.text AS alias_text
FROM cell head JOIN cell body USING (column_no)
WHERE head.sheet_row = 3 AND body.sheet_row > 3 AND head.text IS NOT NULL AND body.text IS NOT NULL
