-- uses: current_reports
SELECT country_region AS country, report_date AS first_death_date, count(*) AS n_places,
       sum(deaths)::BIGINT AS deaths
FROM current_reports r JOIN place_lookup USING (uid)
WHERE r.deaths > 0 AND country_region IS NOT NULL
GROUP BY country_region, report_date
QUALIFY report_date = min(report_date) OVER (PARTITION BY country_region)
