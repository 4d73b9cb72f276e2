WITH cells AS (
    SELECT flower_id, species, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
           unnest([sepal_length, sepal_width, petal_length, petal_width]) AS raw
    FROM flowers
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
), model AS (
    SELECT species AS candidate, measure, count(*) AS n, avg(raw) AS mean, var_pop(raw) + 1e-9 AS variance
    FROM cells WHERE species IS NOT NULL GROUP BY ALL
), joints AS (
    SELECT flower_id, species, candidate,
           ln(any_value(n)) - sum(ln(variance) + pow(raw - mean, 2) / variance) / 2 AS joint
    FROM cells LEFT JOIN model USING (measure) GROUP BY ALL
)
SELECT flower_id, species, first(candidate ORDER BY joint DESC, candidate) AS predicted,
       1 / sum(exp(joint - best)) AS probability
FROM (SELECT *, max(joint) OVER (PARTITION BY flower_id) AS best FROM joints)
GROUP BY ALL
