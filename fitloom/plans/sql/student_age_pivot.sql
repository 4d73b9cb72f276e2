SELECT home_state, first_name, avg(age) FILTER (track = 'A') AS age_a, avg(age) FILTER (track = 'B') AS age_b,
       avg(age) FILTER (track = 'C') AS age_c
FROM study_records
WHERE home_state IS NOT NULL AND first_name IS NOT NULL AND age IS NOT NULL AND track IN ('A', 'B', 'C')
GROUP BY ALL
