WITH cut AS (
    SELECT *, CASE WHEN file_name LIKE '%.txt' THEN chr(9) ELSE ',' END AS mark,
           regexp_extract_all(line_text || mark, replace('("(?:[^"]|"")*"|[^",][^,]*|),', ',', mark), 1) AS written
    FROM file_lines
), lines AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN list_sum([length(f) + 1 FOR f IN written]) = length(line_text) + 1
                THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN written] END AS fields
    FROM cut
), cells AS (
    SELECT h.file_name, place, h.fields[place + 1] AS header, trim(d.fields[place + 1], ' ') AS v
    FROM (SELECT *, unnest(range(len(fields))) AS place FROM lines WHERE line_no = 1) h
    LEFT JOIN (SELECT * FROM lines WHERE line_no > 1 AND line_text <> '') d
        ON d.file_name = h.file_name AND len(d.fields) = len(h.fields)
)
SELECT file_name, place::INT AS column_index, replace(header, ' ', '') AS column_name,
       CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) FILTER (v <> '')
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) FILTER (v <> '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS row_count, count(*) FILTER (v = '') AS missing_count
FROM cells
GROUP BY file_name, place, header
