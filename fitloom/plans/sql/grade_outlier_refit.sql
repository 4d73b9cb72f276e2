WITH points AS (
    SELECT unnest(['plain', 'with_outlier']) AS variant, hours_studied AS x, test_grade AS y
    FROM study_records WHERE isfinite(hours_studied) AND test_grade IS NOT NULL
    UNION ALL SELECT 'with_outlier', 5, 100
), lines AS (
    SELECT variant, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM points GROUP BY variant
)
SELECT variant, count(*) AS row_count, intercept, slope, intercept + 6 * slope AS grade_at_6,
       1 - avg(pow(y - intercept - slope * x, 2)) / nullif(var_pop(y), 0) AS r2,
       avg(abs(y - intercept - slope * x)) AS mae, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM points JOIN lines USING (variant)
GROUP BY variant, intercept, slope
