-- uses: proximity_edges
WITH RECURSIVE best (country, route_km, legs) USING KEY (country) AS (
    SELECT DISTINCT country1, 0::BIGINT, 0 FROM proximity_edges WHERE country1 = 'Veldrith'
    UNION ALL
    SELECT country1, via.route_km + distance_km, via.legs + 1
    FROM best via
    JOIN proximity_edges ON country2 = via.country
    LEFT JOIN recurring.best known ON known.country = country1
    WHERE known.country IS NULL
       OR (via.route_km + distance_km, via.legs + 1) < (known.route_km, known.legs)
    QUALIFY row_number() OVER (
        PARTITION BY country1 ORDER BY via.route_km + distance_km, via.legs) = 1
)
SELECT country, route_km, legs FROM best
