-- uses: case_panel_merge
SELECT *, CASE WHEN confirmed = 0 THEN 0 ELSE deaths / confirmed END AS death_rate,
       CASE WHEN confirmed = 0 THEN 0 ELSE recovered / confirmed END AS recovery_rate
FROM (
    SELECT report_date, sum(confirmed)::BIGINT AS confirmed, sum(recovered)::BIGINT AS recovered,
           sum(deaths)::BIGINT AS deaths
    FROM case_panel_merge
    GROUP BY report_date
)
