SELECT *, list_position(['statistics', 'skills', 'and', 'important'], word) - 1 AS word_index
FROM (
    SELECT message_id, unnest(range(len(found)))::INT AS token_offset, unnest(found) AS word
    FROM (SELECT *, regexp_extract_all(raw_text, '[\p{L}\p{N}_]+|[^\p{Z}\t-\r\x{85}]') AS found FROM forum_messages)
)
WHERE word_index IS NOT NULL
