WITH located AS (
    SELECT uid, lat, long_ AS lon FROM place_lookup
    WHERE lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180
), paired AS (
    SELECT a.uid, b.uid AS other,
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 AS h,
           floor(2 * 6371 * asin(sqrt(least(h, 1))))::INT AS km
    FROM located a JOIN located b ON a.uid <> b.uid
)
SELECT uid, first(other ORDER BY km, other) AS nearest_uid, min(km) AS nearest_km,
       first(other ORDER BY km DESC, other) AS farthest_uid, max(km) AS farthest_km
FROM located LEFT JOIN paired USING (uid)
GROUP BY uid
