SELECT decl_date, competitor, models, comp_types, detailed_description
FROM import_history
WHERE coalesce(comp_types, '') NOT IN (
    'Unknown Type', 'Recip', 'Screw', 'Scroll', 'Open-type', 'Centrifugal', 'Rotary'
)
