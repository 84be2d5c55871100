-- Every ordered pair of located places under 700 km apart, which is less than 7 degrees.
WITH located AS (
    SELECT uid, lat, long_ AS lon FROM place_lookup
    WHERE lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180
), paired AS (
    SELECT a.uid AS uid1, b.uid AS uid2,
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 AS h
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 7 AND a.lat + 7
)
SELECT uid1, uid2, floor(2 * 6371 * asin(sqrt(least(h, 1))))::INT AS distance_km
FROM paired
WHERE distance_km < 700
