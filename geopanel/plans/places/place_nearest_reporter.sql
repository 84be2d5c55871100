-- uses: place_latest_status
WITH located AS (
    SELECT uid, lat, long_ AS lon, infections_per_1000
    FROM place_lookup LEFT JOIN place_latest_status USING (uid)
    WHERE lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180
), paired AS (
    SELECT a.uid, b.uid AS other, b.infections_per_1000 AS other_per_1000,
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 AS h,
           floor(2 * 6371 * asin(sqrt(least(h, 1))))::INT AS km
    FROM located a JOIN located b ON a.uid <> b.uid AND b.infections_per_1000 IS NOT NULL
)
SELECT uid, infections_per_1000, first(other ORDER BY km, other) AS reporter_uid,
       min(km) AS reporter_km, first(other_per_1000 ORDER BY km, other) AS reporter_per_1000
FROM located LEFT JOIN paired USING (uid)
GROUP BY uid, infections_per_1000
