-- uses: place_radius_pairs, place_latest_status
SELECT p.uid, count(uid2) AS neighbours, count(s.uid) AS reporting_neighbours,
       1000 * sum(s.confirmed) / sum(s.population) AS infections_per_1000,
       max(s.infections_per_1000) AS worst_per_1000
FROM place_lookup p
LEFT JOIN place_radius_pairs ON uid1 = p.uid
LEFT JOIN place_latest_status s ON s.uid = uid2 AND s.confirmed IS NOT NULL AND s.population > 0
GROUP BY p.uid
