-- uses: series_cells, province_panel, country_dimension
WITH named AS (
    SELECT * FROM country_dimension
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY cc NULLS LAST) = 1
), counts AS (
    SELECT country, report_date, sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths, sum(recovered)::BIGINT AS recovered
    FROM province_panel
    GROUP BY country, report_date
), agency_names AS (
    SELECT country, report_date, sum(amount)::BIGINT AS total
    FROM series_cells
    WHERE feed = 'agency'
    GROUP BY country, report_date
), agency AS (
    SELECT cc, report_date, max(total) AS agency_cases
    FROM agency_names JOIN named USING (country)
    GROUP BY cc, report_date
)
SELECT cc, report_date, country, confirmed, deaths, recovered, population, lat, lon, agency_cases
FROM counts LEFT JOIN named USING (country) LEFT JOIN agency USING (cc, report_date)
