-- uses: place_distances
SELECT uid1 AS uid, row_number() OVER (PARTITION BY uid1 ORDER BY distance_km, uid2)::INT AS pos,
       uid2 AS neighbour_uid, distance_km
FROM place_distances
WHERE distance_km > 0
QUALIFY pos <= 20
