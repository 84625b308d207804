-- Per document, the words covered by a run of 35 that also starts elsewhere, and a digest of the others.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
),
starts AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN generate_series(1, len(words) - 34)]) AS passage
    FROM split
),
judged AS (
    SELECT doc, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM starts
),
marked AS (
    SELECT doc, place, word, bool_or(is_repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS is_cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id
