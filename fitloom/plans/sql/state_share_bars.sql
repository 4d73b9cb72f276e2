WITH counts AS (
    SELECT home_state, term, count(*) AS record_count, sum(count(*)) OVER (PARTITION BY home_state) AS in_state
    FROM study_records WHERE home_state IS NOT NULL AND term IS NOT NULL GROUP BY home_state, term
)
SELECT home_state, term, record_count,
       (sum(record_count) OVER (PARTITION BY home_state ORDER BY term) - record_count)::BIGINT AS stack_base,
       100 * record_count / in_state AS pct_of_state, 100 * record_count / sum(record_count) OVER () AS pct_of_all,
       dense_rank() OVER (ORDER BY in_state DESC, home_state)::INT AS state_rank
FROM counts
