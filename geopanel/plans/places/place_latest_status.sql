-- uses: current_reports
SELECT uid, country_region AS country, report_date, confirmed, deaths, recovered, population,
       CASE WHEN confirmed = 0 THEN 0 ELSE deaths / confirmed END AS death_rate,
       CASE WHEN confirmed = 0 THEN 0 ELSE recovered / confirmed END AS recovery_rate,
       confirmed::DOUBLE * 1000 / nullif(population, 0) AS infections_per_1000
FROM current_reports LEFT JOIN place_lookup USING (uid)
QUALIFY report_date = max(report_date) OVER (PARTITION BY uid)
