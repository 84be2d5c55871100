-- uses: report_changes
SELECT uid, report_date, previous_date, confirmed_change, deaths_change, recovered_change
FROM report_changes
