-- Each skeleton reaches all skeletons of its firm through shared registration codes.
WITH RECURSIVE sighting AS (
    SELECT
        indian_importer, importer_company_code,
        regexp_replace(upper(indian_importer), '[^\p{L}\p{Nd}]', '', 'g') AS skeleton,
        count(*) AS lines
    FROM declarations
    WHERE skeleton <> ''
    GROUP BY ALL
), link AS (
    SELECT DISTINCT one.skeleton AS source, other.skeleton AS target
    FROM sighting one JOIN sighting other USING (importer_company_code)
), reach (skeleton, reached) AS (
    SELECT skeleton, skeleton FROM sighting
    UNION
    SELECT skeleton, target FROM reach JOIN link ON source = reached
), spelling AS (
    SELECT indian_importer, firm, sum(lines) AS lines
    FROM sighting
    JOIN (SELECT skeleton, min(reached) AS firm FROM reach GROUP BY ALL) USING (skeleton)
    GROUP BY indian_importer, firm
)
SELECT
    indian_importer,
    first(indian_importer) OVER (PARTITION BY firm ORDER BY lines DESC, indian_importer)
        AS firm_name,
    count(*) OVER (PARTITION BY firm) AS firm_spellings,
    sum(lines) OVER (PARTITION BY firm)::BIGINT AS firm_lines
FROM spelling
