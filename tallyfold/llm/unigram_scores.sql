-- Each document's add-one unigram log probability, with a seventh of the documents held out.
-- uses: lowered_documents
WITH tokens AS (
    SELECT doc_id,
           -- DuckDB has no CRC-32, so it is worked out bit by bit.
           xor(list_reduce(
               flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
               lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384), 4294967295
           ), 4294967295) % 7 = 2 AS held_out,
           unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM lowered_documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
