-- uses: case_panel_merge, proximity_edges, mobility_features
SELECT 'panel' AS stage, count(*) AS n_rows, count(DISTINCT country) AS n_countries,
       coalesce(sum(confirmed), 0)::BIGINT AS total
FROM case_panel_merge
UNION ALL
SELECT 'edges', count(*), count(DISTINCT country1), coalesce(sum(distance_km), 0)::BIGINT
FROM proximity_edges
UNION ALL
SELECT 'features', count(*), count(DISTINCT country), coalesce(sum(confirmed_change), 0)::BIGINT
FROM mobility_features
