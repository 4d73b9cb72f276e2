WITH split AS (SELECT *, regexp_split_to_array(raw_text, '\r?\n') AS lines FROM forum_messages),
headless AS (SELECT *, lines[coalesce(list_position(lines, ''), len(lines)) + 1:] AS rest FROM split),
unsigned AS (SELECT *, rest[:coalesce(list_position(rest, '-- ') - 1, len(rest))] AS content FROM headless),
used AS (
    SELECT message_id, split_name, board,
           lower(array_to_string([line FOR line IN content IF NOT starts_with(line, '>')], ' ')) AS body
    FROM unsigned WHERE board IS NOT NULL AND split_name IN ('train', 'test')
), worded AS (
    SELECT used.*, [w FOR w IN regexp_extract_all(body, '[\p{L}\p{N}_]{2,}') IF NOT list_contains(stops, w)] AS words
    FROM used, (SELECT coalesce(list(word), []) AS stops FROM lexicon WHERE is_stop)
), counts AS (
    SELECT message_id, split_name, board, term, count(*) AS c
    FROM (SELECT *, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term FROM worded)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, 1 + ln((1 + n) / (1 + count(*))) AS idf
    FROM counts, (SELECT count(*) AS n FROM used WHERE split_name = 'train')
    WHERE split_name = 'train' GROUP BY term, n HAVING count(*) <= n / 2
), weights AS (
    SELECT *, (1 + ln(c)) * idf / sqrt(sum(pow((1 + ln(c)) * idf, 2)) OVER (PARTITION BY message_id)) AS weight
    FROM counts JOIN vocabulary USING (term)
), masses AS (SELECT board AS candidate, term, sum(weight) AS mass FROM weights WHERE split_name = 'train' GROUP BY ALL),
boards AS (
    SELECT board AS candidate, count(*) AS size,
           (SELECT coalesce(sum(mass), 0) FROM masses WHERE masses.candidate = used.board)
               + (SELECT count(*) FROM vocabulary) AS total
    FROM used WHERE split_name = 'train' GROUP BY board
), joints AS (
    SELECT message_id, candidate, ln(size) + coalesce(sum(weight * ln((coalesce(mass, 0) + 1) / total)), 0) AS joint
    FROM used LEFT JOIN weights USING (message_id) CROSS JOIN boards LEFT JOIN masses USING (candidate, term)
    GROUP BY message_id, candidate, size
)
SELECT message_id, split_name, board, first(candidate ORDER BY joint DESC, candidate) AS predicted,
       1 / sum(exp(joint - best)) AS probability
FROM used LEFT JOIN (SELECT *, max(joint) OVER (PARTITION BY message_id) AS best FROM joints) USING (message_id)
GROUP BY ALL
