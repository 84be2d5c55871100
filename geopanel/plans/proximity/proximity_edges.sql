-- uses: country_distances
SELECT country1, country2, distance_km FROM country_distances
WHERE distance_km > 0 AND distance_km < 700
