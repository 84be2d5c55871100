-- uses: mobility_totals
SELECT cc, week_end, count(*) AS n_rows, avg(total) AS mobility
FROM (SELECT cc, total, report_date + unnest(range(7))::INT AS week_end FROM mobility_totals)
WHERE cc IS NOT NULL AND week_end IS NOT NULL AND total IS NOT NULL
GROUP BY cc, week_end
