-- uses: current_reports
SELECT *, CASE WHEN confirmed = 0 THEN 0 ELSE deaths / confirmed END AS death_rate,
       CASE WHEN confirmed = 0 THEN 0 ELSE recovered / confirmed END AS recovery_rate
FROM (
    SELECT report_date, count(*) AS n_places, sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths, sum(recovered)::BIGINT AS recovered
    FROM current_reports
    GROUP BY report_date
)
