WITH cells AS (
    SELECT flower_id, species, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
           unnest([sepal_length, sepal_width, petal_length, petal_width]) AS raw
    FROM flowers
), grouped AS (
    SELECT measure, species, CASE WHEN isfinite(raw) THEN raw END AS v FROM cells WHERE species IS NOT NULL
    UNION ALL SELECT measure, NULL, CASE WHEN isfinite(raw) THEN raw END FROM cells
)
SELECT measure, species, count(v) AS value_count, count(*) - count(v) AS missing_count,
       count(DISTINCT v) AS distinct_count, coalesce(sum(v), 0) AS total, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM grouped
GROUP BY ALL
