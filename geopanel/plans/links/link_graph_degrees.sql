-- uses: link_edges
SELECT ids.uid, p.uid IS NOT NULL AS in_lookup, combined_key,
       (SELECT count(*) FROM link_edges WHERE src = ids.uid) AS out_degree,
       (SELECT count(*) FROM link_edges WHERE dst = ids.uid) AS in_degree
FROM (SELECT uid FROM place_lookup UNION SELECT unnest([src, dst]) FROM link_edges) ids
LEFT JOIN place_lookup p ON p.uid = ids.uid
