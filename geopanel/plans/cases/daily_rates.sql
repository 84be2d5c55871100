-- uses: case_panel_merge
SELECT country, report_date, confirmed, recovered, deaths,
       CASE WHEN confirmed = 0 THEN 0 ELSE recovered / confirmed END AS recovery_rate,
       CASE WHEN confirmed = 0 THEN 0 ELSE deaths / confirmed END AS death_rate
FROM case_panel_merge
