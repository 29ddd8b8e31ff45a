SELECT competitor, models, detailed_description, min(decl_date) AS first_date, row_number() OVER (
    PARTITION BY competitor, models ORDER BY min(decl_date), detailed_description
)::INT AS wording_no
FROM dated_history
WHERE competitor IS NOT NULL AND models IS NOT NULL AND detailed_description IS NOT NULL
GROUP BY competitor, models, detailed_description
QUALIFY wording_no <= 5
