WITH used AS (SELECT hours_studied AS x, passed FROM study_records WHERE isfinite(hours_studied) AND passed IN (0, 1)),
line AS (
    SELECT CASE WHEN min(x) < max(x) THEN regr_slope(passed, x) ELSE 0 END AS slope,
           avg(passed) - slope * avg(x) AS intercept
    FROM used
), scored AS (SELECT passed, (intercept + slope * x >= 0.5)::INT AS predicted FROM used, line),
classes AS (
    SELECT c::VARCHAR AS label, count(*) FILTER (passed = c) AS support,
           count(*) FILTER (passed = c AND predicted = 0) AS predicted_0,
           count(*) FILTER (passed = c AND predicted = 1) AS predicted_1,
           coalesce(avg((passed = c)::INT) FILTER (predicted = c), 0) AS "precision",
           coalesce(avg((predicted = c)::INT) FILTER (passed = c), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM scored, range(2) AS labels(c) GROUP BY c
)
SELECT * FROM classes
UNION ALL
SELECT 'macro', sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
       avg("precision"), avg(recall), avg(f1)
FROM classes
UNION ALL
SELECT 'weighted', sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
       sum("precision" * support) / sum(support), sum(recall * support) / sum(support), sum(f1 * support) / sum(support)
FROM classes
