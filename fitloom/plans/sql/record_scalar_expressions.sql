SELECT record_id, a / nullif(b, 0) AS ratio, floor(ratio)::BIGINT AS floor_quotient,
       a - b * floor_quotient AS remainder, a & b AS bit_and, a | b AS bit_or, xor(a, b) AS bit_xor, ~a AS bit_not,
       a * 16 AS shifted_left, floor(a / 16)::BIGINT AS shifted_right, a > 0 AND b > 0 AS both_positive,
       a IS NOT DISTINCT FROM b AS same, 1 / (1 + exp(-b)) AS sigmoid,
       CASE WHEN p > 0 AND p < 1 THEN ln(p / (1 - p)) END AS log_odds, CASE WHEN a >= 0 THEN sqrt(a) END AS root
FROM (SELECT record_id, test_grade::BIGINT - 50 AS a, age::BIGINT - 20 AS b, test_grade / 100 AS p FROM study_records)
