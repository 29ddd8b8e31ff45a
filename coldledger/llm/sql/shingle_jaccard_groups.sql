WITH RECURSIVE
shingles AS (
    SELECT DISTINCT row_no,
           translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT row_no,
               unnest([array_to_string(words[i:i + 2], ' ')
                       FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM document_words WHERE len(words) > 0
    )
),
sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM document_words LEFT JOIN shingles USING (row_no) GROUP BY ALL
),
common AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT row_no, doc_id AS reached_id FROM sizes
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (row_no) GROUP BY row_no, doc_id, n_shingles
