WITH spring AS (SELECT * FROM study_records WHERE term = 'spring'),
autumn AS (SELECT * FROM study_records WHERE term = 'autumn'),
joined AS (
    SELECT 'inner' AS join_kind, l, r FROM spring l JOIN autumn r ON l.student_id = r.student_id
    UNION ALL SELECT 'left', l, r FROM spring l LEFT JOIN autumn r ON l.student_id = r.student_id
    UNION ALL SELECT 'right', l, r FROM spring l RIGHT JOIN autumn r ON l.student_id = r.student_id
    UNION ALL SELECT 'outer', l, r FROM spring l FULL JOIN autumn r ON l.student_id = r.student_id
)
SELECT join_kind, l.record_id AS record_id_left, r.record_id AS record_id_right,
       coalesce(l.student_id, r.student_id) AS student_id,
       l.first_name AS first_name_left, l.last_name AS last_name_left,
       r.first_name AS first_name_right, r.last_name AS last_name_right
FROM joined
