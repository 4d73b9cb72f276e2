WITH split AS (SELECT *, regexp_split_to_array(raw_text, '\r?\n') AS lines FROM forum_messages),
headless AS (SELECT *, lines[coalesce(list_position(lines, ''), len(lines)) + 1:] AS rest FROM split),
unsigned AS (SELECT *, rest[:coalesce(list_position(rest, '-- ') - 1, len(rest))] AS content FROM headless)
SELECT message_id, board,
       trim(array_to_string([line FOR line IN content IF NOT starts_with(line, '>')], chr(10)), chr(10)) AS body,
       coalesce(len([line FOR line IN content IF starts_with(line, '>')]), 0)::INT AS quoted_lines,
       coalesce(list_contains(rest, '-- '), false) AS has_signature
FROM unsigned
