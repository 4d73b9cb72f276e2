SELECT flower_id,
       row_number() OVER (
           ORDER BY species NULLS LAST, CASE WHEN NOT isnan(sepal_length) THEN sepal_length END NULLS LAST, flower_id
       ) - 1 AS row_index,
       row_index < 5 AS in_head, row_index >= count(*) OVER () - 5 AS in_tail, row_index < 3 AS in_slice,
       row_index IN (1, 2, 4) AS is_picked
FROM flowers
