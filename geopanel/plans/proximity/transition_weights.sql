-- uses: proximity_edges
SELECT country1 AS src, country2 AS dst, distance_km,
       1 / count(*) OVER (PARTITION BY country1) AS weight
FROM proximity_edges
