-- uses: proximity_edges
WITH RECURSIVE reached (country, hops) USING KEY (country) AS (
    SELECT DISTINCT country1, 0 FROM proximity_edges WHERE country1 = 'Veldrith'
    UNION ALL
    SELECT DISTINCT country1, hops + 1
    FROM reached JOIN proximity_edges ON country2 = country
    WHERE country1 NOT IN (SELECT country FROM recurring.reached)
)
SELECT country, hops FROM reached
