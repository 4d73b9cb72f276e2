SELECT species, count(*) AS value_count, count(*) / sum(count(*)) OVER () AS share
FROM flowers
WHERE species IS NOT NULL
GROUP BY species
