-- uses: case_panel_merge
SELECT country, count(*) AS days_compared, count(*) FILTER (gap <> 0) AS days_differing,
       first(gap ORDER BY abs(gap) DESC, report_date) AS widest_gap,
       first(report_date ORDER BY abs(gap) DESC, report_date) AS widest_gap_date,
       max(report_date) AS last_date, first(gap ORDER BY report_date DESC) AS last_gap
FROM (SELECT *, confirmed - agency_cases AS gap FROM case_panel_merge)
WHERE gap IS NOT NULL
GROUP BY country
