WITH cells AS (
    SELECT outcome,
           unnest(['preg_count', 'glucose_concentration', 'blood_pressure', 'skin_thickness', 'serum_insulin', 'bmi',
                   'pedigree_function', 'age']) AS feature,
           unnest([preg_count, glucose_concentration, blood_pressure, skin_thickness, serum_insulin, bmi,
                   pedigree_function, age]) AS threshold
    FROM screenings WHERE outcome IN (0, 1)
), points AS (
    SELECT feature, threshold, (sum(sum(outcome)) OVER downwards)::BIGINT AS true_positives,
           (sum(sum(1 - outcome)) OVER downwards)::BIGINT AS false_positives,
           true_positives / nullif(sum(sum(outcome)) OVER (PARTITION BY feature), 0) AS tpr,
           false_positives / nullif(sum(sum(1 - outcome)) OVER (PARTITION BY feature), 0) AS fpr
    FROM cells WHERE isfinite(threshold) GROUP BY feature, threshold
    WINDOW downwards AS (PARTITION BY feature ORDER BY threshold DESC)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER downwards) * (tpr + lag(tpr, 1, 0) OVER downwards) / 2 AS area
    FROM points WHERE tpr IS NOT NULL AND fpr IS NOT NULL
    WINDOW downwards AS (PARTITION BY feature ORDER BY threshold DESC)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY feature) AS auc FROM strips
