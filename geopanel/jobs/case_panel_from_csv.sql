-- uses: delivered_cells, lookup_csv_conform
WITH named AS (
    SELECT iso2 AS cc, country_region AS country, sum(population)::BIGINT AS population,
           avg(lat) AS lat, avg(long_) AS lon
    FROM lookup_csv_conform
    WHERE province_state IS NULL
    GROUP BY iso2, country_region
    QUALIFY row_number() OVER (PARTITION BY country_region ORDER BY iso2 NULLS LAST) = 1
), counts AS (
    SELECT country, report_date,
           (sum(amount) FILTER (feed = 'confirmed'))::BIGINT AS confirmed,
           (sum(amount) FILTER (feed = 'deaths'))::BIGINT AS deaths,
           (sum(amount) FILTER (feed = 'recovered'))::BIGINT AS recovered
    FROM delivered_cells
    WHERE is_newest AND feed <> 'agency'
    GROUP BY country, report_date
), agency_names AS (
    SELECT country, report_date, sum(amount)::BIGINT AS total
    FROM delivered_cells
    WHERE is_newest AND feed = 'agency'
    GROUP BY country, report_date
), agency AS (
    SELECT cc, report_date, max(total) AS agency_cases
    FROM agency_names JOIN named USING (country)
    GROUP BY cc, report_date
)
SELECT cc, report_date, country, confirmed, deaths, recovered, population, lat, lon, agency_cases
FROM counts LEFT JOIN named USING (country) LEFT JOIN agency USING (cc, report_date)
