-- uses: current_reports
SELECT *, lag(report_date) OVER days AS previous_date,
       confirmed - lag(confirmed) OVER days AS confirmed_change,
       deaths - lag(deaths) OVER days AS deaths_change,
       recovered - lag(recovered) OVER days AS recovered_change
FROM current_reports
WINDOW days AS (PARTITION BY uid ORDER BY report_date)
