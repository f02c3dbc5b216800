SELECT address, count(*) AS sightings, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM (SELECT {{normalized address_raw}} AS address FROM load_batches)
WHERE address <> ''
GROUP BY address
QUALIFY 500 * sightings >= total
