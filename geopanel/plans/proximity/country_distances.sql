-- uses: located_countries
SELECT * EXCLUDE (h), floor(2 * 6371 * asin(sqrt(least(h, 1))))::INT AS distance_km
FROM (
    SELECT a.country AS country1, a.lat AS lat1, a.lon AS lon1,
           b.country AS country2, b.lat AS lat2, b.lon AS lon2,
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 AS h
    FROM located_countries a JOIN located_countries b ON a.country <> b.country
)
