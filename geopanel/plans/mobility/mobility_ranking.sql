-- uses: mobility_features
SELECT row_number() OVER (ORDER BY round(mobility, 9), country)::INT AS pos, *
FROM (
    SELECT country, max(confirmed) AS confirmed, max(deaths) AS deaths,
           max(recovered) AS recovered, max(agency_cases) AS agency_cases,
           avg(mobility) AS mobility
    FROM mobility_features
    GROUP BY country
)
WHERE confirmed > 5000
QUALIFY pos <= 20
