-- What each importer bought from each competitor in each year.
SELECT decl_year, competitor, indian_importer, coalesce(sum(total_euro_amount), 0)::BIGINT AS euros
FROM dated_history
WHERE competitor IS NOT NULL AND indian_importer IS NOT NULL
GROUP BY ALL
