WITH cells AS (
    SELECT flower_id, species, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
           unnest([sepal_length, sepal_width, petal_length, petal_width]) AS raw
    FROM flowers
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS pair_count, covar_samp(a.raw, b.raw) AS covariance,
       CASE WHEN min(a.raw) < max(a.raw) AND min(b.raw) < max(b.raw) THEN corr(a.raw, b.raw) END AS correlation
FROM cells a JOIN cells b USING (flower_id)
WHERE isfinite(a.raw) AND isfinite(b.raw)
GROUP BY a.measure, b.measure
