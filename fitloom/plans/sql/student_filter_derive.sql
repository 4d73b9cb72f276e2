SELECT record_id, home_state AS state_name, first_name || '_' || last_name AS full_name, age::BIGINT + 5 AS age_plus_5,
       CASE WHEN test_grade >= 99 THEN 'A' WHEN test_grade >= 75 THEN 'B' WHEN test_grade >= 60 THEN 'C'
            WHEN test_grade >= 35 THEN 'D' WHEN test_grade < 35 THEN 'F' END AS letter_grade,
       CASE WHEN regexp_full_match(tested_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(tested_on AS DATE) END
           AS test_date,
       test_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AS in_first_half
FROM study_records
WHERE track IN ('A', 'B') AND (isfinite(hours_studied) AND hours_studied > 7.5 OR age > 25)
