SELECT flower_id,
       (l - avg(l) OVER ()) / coalesce(nullif(stddev_pop(l) OVER (), 0), 1) AS length_z,
       (w - avg(w) OVER ()) / coalesce(nullif(stddev_pop(w) OVER (), 0), 1) AS width_z,
       (l - min(l) OVER ()) / coalesce(nullif(max(l) OVER () - min(l) OVER (), 0), 1) AS length_unit,
       (w - min(w) OVER ()) / coalesce(nullif(max(w) OVER () - min(w) OVER (), 0), 1) AS width_unit
FROM (
    SELECT flower_id, CASE WHEN isfinite(petal_length) THEN petal_length END AS l,
           CASE WHEN isfinite(petal_width) THEN petal_width END AS w
    FROM flowers
)
