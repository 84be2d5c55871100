-- uses: current_reports
SELECT * FROM current_reports
