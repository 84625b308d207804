-- Components of the documents whose sets of three-word shingles have a Jaccard similarity of 0.85 or more.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
intersections AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
similar_pairs AS MATERIALIZED (
    SELECT doc_id, other_id
    FROM intersections JOIN sizes a USING (doc_id) JOIN sizes b (other_id) USING (other_id)
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT other_id, member FROM reached JOIN similar_pairs USING (doc_id)
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
