-- uses: link_edges
WITH RECURSIVE hubs AS (
    SELECT id
    FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM link_edges)
    LEFT JOIN link_edges ON dst = id AND src <> id
    GROUP BY id
    ORDER BY count(DISTINCT src) DESC, id
    LIMIT 5
), reached (uid, landmark_uid, hops) USING KEY (uid, landmark_uid) AS (
    SELECT id, id, 0 FROM hubs
    UNION ALL
    SELECT DISTINCT src, via.landmark_uid, via.hops + 1
    FROM reached via
    JOIN link_edges ON dst = via.uid
    ANTI JOIN recurring.reached known ON known.uid = src AND known.landmark_uid = via.landmark_uid
)
SELECT uid, landmark_uid, hops FROM reached
