SELECT iso2 AS cc, country_region AS country, sum(population)::BIGINT AS population,
       avg(lat) AS lat, avg(long_) AS lon
FROM place_lookup
WHERE province_state IS NULL
GROUP BY iso2, country_region
