WITH cells AS (
    SELECT flower_id, species, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
           unnest([sepal_length, sepal_width, petal_length, petal_width]) AS raw
    FROM flowers
), grouped AS (
    SELECT measure, species, CASE WHEN isfinite(raw) THEN raw END AS v FROM cells WHERE species IS NOT NULL
    UNION ALL SELECT measure, NULL, CASE WHEN isfinite(raw) THEN raw END FROM cells
), boxed AS (
    SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.5) OVER box AS median,
           quantile_cont(v, 0.75) OVER box AS q3
    FROM grouped WHERE v IS NOT NULL
    WINDOW box AS (PARTITION BY measure, species)
), marked AS (
    SELECT *, q1 - v > 1.5 * (q3 - q1) + 1e-9 AS low, v - q3 > 1.5 * (q3 - q1) + 1e-9 AS high FROM boxed
)
SELECT measure, species, q1, median, q3,
       least(q1, min(v) FILTER (NOT low AND NOT high)) AS low_whisker,
       greatest(q3, max(v) FILTER (NOT low AND NOT high)) AS high_whisker,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM marked
GROUP BY measure, species, q1, median, q3
