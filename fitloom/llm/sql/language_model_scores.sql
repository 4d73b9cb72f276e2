-- All columns but the hidden Markov score. DuckDB has no crc32, so the first step computes it bit by bit.
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
        xor(4294967295, list_reduce(
            [4294967295] || flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::VARCHAR, '')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384))) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token FROM folded
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
