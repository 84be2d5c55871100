-- uses: case_panel_merge
SELECT *, confirmed::DOUBLE * 1000 / nullif(population, 0) AS infections_per_1000
FROM case_panel_merge
QUALIFY report_date = max(report_date) OVER (PARTITION BY country)
