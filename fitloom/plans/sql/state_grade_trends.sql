WITH usable AS (
    SELECT record_id, home_state, try_cast(tested_on AS DATE) AS test_date, test_grade::BIGINT AS test_grade
    FROM (
        SELECT min(record_id) AS record_id, * EXCLUDE (record_id, hours_studied), nullif(hours_studied, 'NaN'::DOUBLE)
        FROM study_records
        GROUP BY ALL
    )
    WHERE home_state IS NOT NULL AND test_grade IS NOT NULL AND strftime(test_date, '%Y-%m-%d') = tested_on
)
SELECT *, test_grade - lag(test_grade) OVER recent AS grade_change,
    if(count(*) OVER recent = 20, avg(test_grade) OVER recent, NULL) AS recent_mean
FROM usable
WINDOW recent AS (PARTITION BY home_state ORDER BY test_date, record_id ROWS 19 PRECEDING)
