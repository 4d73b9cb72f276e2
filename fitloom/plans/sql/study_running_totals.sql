SELECT record_id,
       CASE WHEN isfinite(hours_studied)
            THEN sum(hours_studied) FILTER (isfinite(hours_studied)) OVER (ORDER BY record_id) END AS hours_total,
       CASE WHEN test_grade IS NOT NULL THEN sum(test_grade) OVER (ORDER BY record_id) END::BIGINT AS grade_total,
       CASE WHEN test_grade IS NOT NULL AND home_state IS NOT NULL
            THEN sum(test_grade) OVER (PARTITION BY home_state ORDER BY record_id) END::BIGINT AS state_grade_total
FROM study_records
