-- uses: link_edges, link_landmark_hops
SELECT uid, count(hops)::INT AS hubs_reached,
       first(landmark_uid ORDER BY hops, landmark_uid) AS nearest_hub_uid, min(hops) AS hops
FROM (SELECT DISTINCT unnest([src, dst]) AS uid FROM link_edges)
LEFT JOIN link_landmark_hops USING (uid)
GROUP BY uid
