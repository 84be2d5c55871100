-- uses: latest_country_rows
SELECT row_number() OVER (ORDER BY deaths / confirmed DESC NULLS LAST, country)::INT AS pos,
       country, confirmed, deaths, deaths / confirmed AS death_rate
FROM latest_country_rows
WHERE confirmed > 10000
QUALIFY pos <= 20
