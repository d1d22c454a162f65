-- Texts are cut into runs of ASCII and single other characters, and the latter are looked up.
-- uses: decompositions
WITH cells AS (
    SELECT doc_id, field, regexp_extract_all(coalesce(cell, 'nan') || '.', '[\x00-\x7F]+|[^\x00-\x7F]') AS pieces
    FROM documents UNPIVOT INCLUDE NULLS (cell FOR field IN (text, lang, source))
),
folded AS (
    SELECT doc_id, field,
           regexp_replace(string_agg(coalesce(plain, piece), '' ORDER BY place),
                          '[^A-Za-z0-9\x09-\x0D\x1C-\x20]', '', 'g') AS cleaned
    FROM (SELECT doc_id, field, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cells)
    LEFT JOIN (SELECT chr(code) AS piece, array_to_string([chr(c) FOR c IN ascii_codes], '') AS plain
               FROM decompositions) USING (piece)
    GROUP BY ALL
)
SELECT doc_id, max(cleaned) FILTER (field = 'text') AS text, max(cleaned) FILTER (field = 'lang') AS lang,
       max(cleaned) FILTER (field = 'source') AS source, n_chars
FROM folded JOIN documents USING (doc_id)
GROUP BY doc_id, n_chars
