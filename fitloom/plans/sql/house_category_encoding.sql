WITH levels AS (
    SELECT list(stories ORDER BY stories) AS sorted, list(stories ORDER BY first_id) AS by_appearance
    FROM (SELECT stories, min(house_id) AS first_id FROM houses WHERE stories IS NOT NULL GROUP BY stories)
)
SELECT house_id, coalesce(list_position(sorted, stories), 0) - 1 AS sorted_code,
       coalesce(list_position(by_appearance, stories), 0) - 1 AS appearance_code,
       [(level IS NOT DISTINCT FROM stories)::INT FOR level IN coalesce(sorted, [])] AS dummies,
       dummies[2:] AS dummies_drop_first,
       [CASE flag WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END
        FOR flag IN [driveway, recroom, fullbase, gashw, airco, prefarea]] AS flag_codes
FROM houses, levels
