WITH cells AS (
    SELECT flower_id, species, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
           unnest([sepal_length, sepal_width, petal_length, petal_width]) AS raw
    FROM flowers
), ranges AS (
    SELECT measure, count(*) AS n, avg(raw) AS mean, CASE WHEN min(raw) < max(raw) THEN stddev_pop(raw) END AS sd,
           min(raw) - CASE WHEN min(raw) = max(raw) THEN 0.5 ELSE 0 END AS lo,
           CASE WHEN min(raw) = max(raw) THEN 1 ELSE max(raw) - min(raw) END / 10 AS w
    FROM cells WHERE isfinite(raw) GROUP BY measure
), counts AS (
    SELECT measure, least(floor((raw - lo) / w + 1e-9), 9)::BIGINT AS bin, count(*) AS found
    FROM cells JOIN ranges USING (measure) WHERE isfinite(raw) GROUP BY ALL
)
SELECT measure, bin::INT AS bin, lo + bin * w AS bin_start, bin_start + w AS bin_end,
       coalesce(found, 0) AS value_count, value_count / (n * w) AS density,
       exp(-pow((bin_start + w / 2 - mean) / sd, 2) / 2) / (sd * sqrt(2 * pi())) AS normal_density
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
