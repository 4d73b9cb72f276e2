WITH records AS (
    SELECT first_name, home_state, age, CASE WHEN isfinite(hours_studied) THEN hours_studied END AS hours
    FROM study_records WHERE first_name IS NOT NULL
), twice AS (
    SELECT 'name_state' AS grouped_by, * FROM records WHERE home_state IS NOT NULL
    UNION ALL SELECT 'name', first_name, NULL, age, hours FROM records
)
SELECT grouped_by, first_name, home_state, count(*) AS row_count, coalesce(sum(age), 0)::BIGINT AS age_sum,
       max(age) AS age_max, count(hours) AS hours_count, coalesce(sum(hours), 0) AS hours_sum,
       min(hours) AS hours_min, max(hours) AS hours_max, avg(hours) AS hours_mean
FROM twice
GROUP BY ALL
