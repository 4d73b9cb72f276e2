WITH used AS (SELECT * FROM study_records WHERE isfinite(hours_studied) AND test_grade IS NOT NULL),
line AS (
    SELECT CASE WHEN min(hours_studied) < max(hours_studied) THEN regr_slope(test_grade, hours_studied) ELSE 0 END
               AS slope,
           avg(hours_studied) AS mean_hours, avg(test_grade) AS mean_grade
    FROM used
)
SELECT record_id, hours_studied, test_grade, mean_grade + slope * (hours_studied - mean_hours) AS predicted,
       pow(test_grade - mean_grade, 2) AS sst, pow(predicted - mean_grade, 2) AS ssr
FROM used, line
