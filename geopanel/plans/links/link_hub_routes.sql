-- uses: link_edges, link_landmark_hops
SELECT here.uid, here.landmark_uid AS hub_uid, here.hops, min(dst) AS next_uid,
       count(DISTINCT dst) AS n_choices
FROM link_landmark_hops here
JOIN link_edges ON src = here.uid
JOIN link_landmark_hops ahead
  ON ahead.uid = dst AND ahead.landmark_uid = here.landmark_uid AND ahead.hops = here.hops - 1
GROUP BY ALL
