-- uses: place_radius_pairs
WITH RECURSIVE reached (uid, origin) AS (
    SELECT uid, uid FROM place_lookup
    WHERE lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180
    UNION
    SELECT uid2, origin FROM reached JOIN place_radius_pairs ON uid1 = uid WHERE origin < uid2
)
SELECT *, count(*) OVER (PARTITION BY cluster_uid) AS cluster_size
FROM (SELECT uid, min(origin) AS cluster_uid FROM reached GROUP BY uid)
