-- uses: country_distances
SELECT row_number() OVER (ORDER BY distance_km, country2)::INT AS pos, *
FROM country_distances
WHERE country1 = 'Veldrith' AND distance_km > 0 AND distance_km < 700
QUALIFY pos <= 20
