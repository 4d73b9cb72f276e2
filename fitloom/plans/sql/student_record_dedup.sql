SELECT record_id, student_id,
       row_number() OVER (
           PARTITION BY student_id, term, first_name, last_name, home_state, track, age, tested_on,
                        CASE WHEN NOT isnan(hours_studied) THEN hours_studied END, test_grade, passed
           ORDER BY record_id) > 1 AS is_repeat,
       record_id = min(record_id) OVER (PARTITION BY student_id) AS is_first,
       record_id = max(record_id) OVER (PARTITION BY student_id) AS is_last
FROM study_records
