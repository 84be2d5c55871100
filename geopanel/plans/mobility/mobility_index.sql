-- uses: mobility_totals
SELECT cc, country_region AS country, report_date, avg(total) AS mobility
FROM mobility_totals
GROUP BY cc, country_region, report_date
