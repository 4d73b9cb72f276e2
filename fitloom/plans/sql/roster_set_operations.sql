WITH a AS (SELECT student_id FROM study_records WHERE term = 'spring' AND student_id IS NOT NULL),
b AS (SELECT student_id FROM study_records WHERE term = 'autumn' AND student_id IS NOT NULL)
SELECT 'stacked' AS operation, student_id, count(*) AS copies FROM (FROM a UNION ALL FROM b) GROUP BY student_id
UNION ALL SELECT 'union', student_id, 1 FROM (FROM a UNION FROM b)
UNION ALL SELECT 'intersection', student_id, 1 FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'difference', student_id, 1 FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'symmetric_difference', student_id, 1 FROM ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
