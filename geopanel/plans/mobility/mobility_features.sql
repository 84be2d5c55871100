-- uses: case_panel_merge, mobility_totals
WITH daily AS (
    SELECT cc, report_date, sum(total) / count(total) AS mobility
    FROM mobility_totals
    GROUP BY cc, report_date
), changes AS (
    SELECT p.*, coalesce(mobility, 0) AS mobility,
           confirmed - lag(confirmed) OVER days AS c, deaths - lag(deaths) OVER days AS d,
           recovered - lag(recovered) OVER days AS r,
           agency_cases - lag(agency_cases) OVER days AS a
    FROM case_panel_merge p LEFT JOIN daily USING (cc, report_date)
    WINDOW days AS (PARTITION BY country ORDER BY report_date)
)
SELECT cc, country, report_date, mobility,
       avg(mobility) OVER weekly AS mobility_week, avg(mobility) OVER monthly AS mobility_month,
       coalesce(confirmed, 0) AS confirmed, coalesce(c, 0) AS confirmed_change,
       coalesce(sum(c) OVER weekly, 0)::BIGINT AS confirmed_week,
       coalesce(sum(c) OVER monthly, 0)::BIGINT AS confirmed_month,
       coalesce(deaths, 0) AS deaths, coalesce(d, 0) AS deaths_change,
       coalesce(sum(d) OVER weekly, 0)::BIGINT AS deaths_week,
       coalesce(sum(d) OVER monthly, 0)::BIGINT AS deaths_month,
       coalesce(recovered, 0) AS recovered, coalesce(r, 0) AS recovered_change,
       coalesce(sum(r) OVER weekly, 0)::BIGINT AS recovered_week,
       coalesce(sum(r) OVER monthly, 0)::BIGINT AS recovered_month,
       coalesce(agency_cases, 0) AS agency_cases, coalesce(a, 0) AS agency_cases_change,
       coalesce(sum(a) OVER weekly, 0)::BIGINT AS agency_cases_week,
       coalesce(sum(a) OVER monthly, 0)::BIGINT AS agency_cases_month
FROM changes
WINDOW weekly AS (PARTITION BY country ORDER BY report_date ROWS 6 PRECEDING),
       monthly AS (PARTITION BY country ORDER BY report_date ROWS 30 PRECEDING)
