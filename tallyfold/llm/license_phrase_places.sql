-- Where each document spells out the name of a licence.
-- uses: lowered_documents
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), phrases (phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
), following AS (
    SELECT doc_id, word,
           concat_ws(' ', text, lead(text, 1) OVER onward, lead(text, 2) OVER onward, lead(text, 3) OVER onward) AS four
    FROM (SELECT doc_id, unnest(words) AS text, unnest(range(len(words))) AS word FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY word)
), places AS (
    SELECT doc_id, label, word FROM following JOIN phrases ON starts_with(four || ' ', phrase || ' ')
)
SELECT doc_id, max(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
