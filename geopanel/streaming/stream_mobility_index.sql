-- uses: mobility_totals
SELECT cc, country_region AS country, report_date, count(*) AS n_rows, count(total) AS n_complete,
       avg(total) AS mobility
FROM mobility_totals
WHERE report_date IS NOT NULL
GROUP BY cc, country_region, report_date
