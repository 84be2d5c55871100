-- uses: current_reports, mobility_totals
SELECT uid, r.report_date, confirmed, count(total) AS n_mobility_rows,
       coalesce(avg(total), 0) AS mobility
FROM current_reports r
LEFT JOIN mobility_totals m ON m.place_id = r.uid AND m.report_date = r.report_date
GROUP BY uid, r.report_date, confirmed
