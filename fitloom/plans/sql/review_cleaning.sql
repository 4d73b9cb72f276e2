WITH steps AS (
    SELECT review_id, trim(regexp_replace(review, '[\p{Z}\t-\r\x{85}]+', ' ', 'g'), ' ') AS squeezed,
           regexp_replace(squeezed, '[0-9]', '', 'g') AS no_numbers
    FROM reviews
)
SELECT steps.*,
       array_to_string([token FOR token IN regexp_extract_all(no_numbers, '[\p{L}\p{N}_]+|[^\p{Z}\t-\r\x{85}]')
                        IF NOT regexp_full_match(token, '[[:punct:]]') AND NOT list_contains(stops, lower(token))], ' ')
           AS cleaned
FROM steps, (SELECT coalesce(list(word), []) AS stops FROM lexicon WHERE is_stop)
