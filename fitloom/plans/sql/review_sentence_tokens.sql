WITH pieces AS (
    SELECT review_id,
           list_filter([regexp_replace(piece, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')
                        FOR piece IN regexp_extract_all(review, '(?s).*?[.!?][\p{Z}\t-\r\x{85}]+|.+')],
                       lambda piece: piece <> '') AS sentences
    FROM reviews
)
SELECT *, regexp_extract_all(sentence, '[\p{L}\p{N}_]+|[^\p{Z}\t-\r\x{85}]') AS word_tokens,
       regexp_extract_all(sentence, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\t-\r\x{85}]+') AS wordpunct_tokens
FROM (
    SELECT review_id, unnest(range(len(sentences)))::INT AS sentence_no, unnest(sentences) AS sentence FROM pieces
)
