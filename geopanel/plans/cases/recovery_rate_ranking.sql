-- uses: latest_country_rows
SELECT row_number() OVER (ORDER BY recovered / confirmed DESC NULLS LAST, country)::INT AS pos,
       country, confirmed, recovered, recovered / confirmed AS recovery_rate
FROM latest_country_rows
WHERE confirmed > 10000
QUALIFY pos <= 20
