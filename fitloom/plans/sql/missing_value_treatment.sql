WITH records AS (
    SELECT record_id, age::DOUBLE AS age, CASE WHEN isfinite(hours_studied) THEN hours_studied END AS hours,
           student_id IS NOT NULL AND term IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
               AND home_state IS NOT NULL AND track IS NOT NULL AND age IS NOT NULL AND tested_on IS NOT NULL
               AND coalesce(isfinite(hours_studied), false) AND test_grade IS NOT NULL AND passed IS NOT NULL
               AS is_complete
    FROM study_records
), cells AS (
    SELECT record_id, 'age' AS column_name, age AS v, is_complete FROM records
    UNION ALL
    SELECT record_id, 'hours_studied', hours, is_complete FROM records
)
SELECT record_id, column_name, v IS NULL AS is_missing, coalesce(v, 0) AS zero_filled,
       coalesce(v, avg(v) OVER (PARTITION BY column_name)) AS mean_filled,
       coalesce(v, lag(v) OVER in_order) AS forward_filled,
       coalesce(v, lead(v) OVER in_order) AS backward_filled, is_complete
FROM cells
WINDOW in_order AS (PARTITION BY column_name ORDER BY record_id)
