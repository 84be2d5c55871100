-- uses: proximity_edges, latest_country_rows
WITH members AS (
    SELECT country1 AS centre, country2 AS country FROM proximity_edges
    UNION
    SELECT a.country1, b.country2
    FROM proximity_edges a JOIN proximity_edges b ON a.country2 = b.country1
), measured AS (
    SELECT * FROM latest_country_rows WHERE confirmed IS NOT NULL AND population > 0
)
SELECT centre AS country, count(*) AS n_countries,
       1000 * sum(confirmed) / sum(population) AS infections_per_1000,
       first(m.country ORDER BY m.infections_per_1000 DESC NULLS LAST, m.country) AS worst_country,
       max(m.infections_per_1000) AS worst_per_1000
FROM members LEFT JOIN measured m ON m.country = members.country
GROUP BY centre
