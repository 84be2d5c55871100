-- uses: located_countries, country_distances
SELECT country, first(country2 ORDER BY distance_km, country2) AS nearest_country,
       min(distance_km) AS nearest_km,
       first(country2 ORDER BY distance_km DESC, country2) AS farthest_country,
       max(distance_km) AS farthest_km
FROM located_countries LEFT JOIN country_distances ON country1 = country
GROUP BY country
