-- uses: link_edges
WITH located AS (
    SELECT uid, lat, long_ AS lon FROM place_lookup
    WHERE lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180
), paired AS (
    SELECT src, dst, n_links,
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2 AS h
    FROM (SELECT src, dst, count(*) AS n_links FROM link_edges GROUP BY src, dst)
    LEFT JOIN located a ON a.uid = src
    LEFT JOIN located b ON b.uid = dst
)
SELECT src, dst, n_links, floor(2 * 6371 * asin(sqrt(if(h > 1, 1, h))))::INT AS distance_km
FROM paired
