-- uses: place_distances
SELECT * FROM place_distances WHERE distance_km > 0 AND distance_km < 30
