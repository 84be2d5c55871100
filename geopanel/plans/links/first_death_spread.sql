-- uses: place_first_death_order
WITH RECURSIVE onsets AS (
    SELECT uid, first_death_date FROM place_first_death_order
), steps AS (
    SELECT DISTINCT src, dst
    FROM place_links JOIN onsets a ON a.uid = src JOIN onsets b ON b.uid = dst
    WHERE a.first_death_date < b.first_death_date
), chains (uid, origin_date, origin_uid, hops) AS (
    SELECT uid, first_death_date, uid, 0 FROM onsets
    UNION
    SELECT dst, origin_date, origin_uid, hops + 1 FROM chains JOIN steps ON src = uid
)
SELECT uid, first_death_date, origin_uid, hops,
       (first_death_date - origin_date)::INT AS days_since_origin
FROM onsets JOIN chains USING (uid)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY origin_date, origin_uid, hops) = 1
