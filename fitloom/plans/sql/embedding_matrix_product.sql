WITH cells AS (
    SELECT vec_id, unnest(range(64))::INT AS place, unnest(embedding)::DOUBLE AS v
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT a.place AS row_index, b.place AS column_index, sum(a.v * b.v) AS product, sum(a.v) * sum(b.v) AS outer_sums
FROM cells a JOIN cells b USING (vec_id)
GROUP BY ALL
