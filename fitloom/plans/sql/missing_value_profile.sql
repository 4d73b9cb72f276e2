WITH records AS (
    SELECT * REPLACE (CASE WHEN isfinite(hours_studied) THEN hours_studied END AS hours_studied) FROM study_records
), counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM records) ON COLUMNS(*) INTO NAME column_name VALUE present
)
SELECT column_name, n AS row_count, n - present AS missing_count, (n - present) / nullif(n, 0) AS missing_share
FROM counts, (SELECT count(*) AS n FROM records)
