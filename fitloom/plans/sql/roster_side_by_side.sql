WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY record_id) - 1 AS row_index FROM study_records
)
SELECT row_index, s.record_id AS spring_record_id, s.test_grade AS spring_grade,
       a.record_id AS autumn_record_id, a.test_grade AS autumn_grade,
       s.record_id IS NOT NULL AND a.record_id IS NOT NULL AS in_both
FROM (SELECT * FROM numbered WHERE term = 'spring') s
FULL JOIN (SELECT * FROM numbered WHERE term = 'autumn') a USING (row_index)
