WITH cut AS (
    SELECT *, CASE WHEN file_name LIKE '%.txt' THEN chr(9) ELSE ',' END AS mark,
           regexp_extract_all(line_text || mark, replace('("(?:[^"]|"")*"|[^",][^,]*|),', ',', mark), 1) AS written
    FROM file_lines
), lines AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN list_sum([length(f) + 1 FOR f IN written]) = length(line_text) + 1
                THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN written] END AS fields
    FROM cut
), checked AS (
    SELECT file_name, line_no,
           list_transform(fields, lambda f, i: nullif(CASE WHEN i = 1 THEN f ELSE trim(f, ' ') END, '')) AS texts,
           list_filter(texts, lambda t, i: i > 1 AND t IS NOT NULL AND NOT CASE
               WHEN i IN (2, 4, 6, 7, 8) THEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')
               ELSE regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS INT) IS NOT NULL END) AS invalid
    FROM lines
    WHERE regexp_full_match(file_name, 'cars/.*\.(csv|txt)') AND line_no > 1 AND line_text <> ''
)
SELECT file_name, line_no, CASE WHEN v IS NULL THEN 'rejected' ELSE 'ok' END AS status, v[1] AS model,
       v[2]::DOUBLE AS mpg, v[3]::INT AS cyl, v[4]::DOUBLE AS disp, v[5]::INT AS hp, v[6]::DOUBLE AS drat,
       v[7]::DOUBLE AS wt, v[8]::DOUBLE AS qsec, v[9]::INT AS vs, v[10]::INT AS am, v[11]::INT AS gear,
       v[12]::INT AS carb
FROM (SELECT *, CASE WHEN len(texts) = 12 AND len(invalid) = 0 THEN texts END AS v FROM checked)
