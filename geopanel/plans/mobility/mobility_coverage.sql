-- uses: case_panel_merge, mobility_totals
WITH observed AS (
    SELECT cc, report_date, count(total) AS n_complete FROM mobility_totals
    WHERE report_date IS NOT NULL
    GROUP BY cc, report_date
), counted AS (
    SELECT country, cc, count(*) AS panel_days, count(*) FILTER (n_complete > 0) AS covered_days,
           count(*) FILTER (n_complete = 0) AS incomplete_days,
           count(*) FILTER (n_complete IS NULL) AS missing_days
    FROM case_panel_merge LEFT JOIN observed USING (cc, report_date)
    GROUP BY country, cc
), lost AS (
    SELECT country, count(*) AS n
    FROM counted JOIN observed USING (cc) ANTI JOIN case_panel_merge USING (country, report_date)
    GROUP BY country
)
SELECT counted.*, coalesce(n, 0) AS lost_days
FROM counted LEFT JOIN lost USING (country)
