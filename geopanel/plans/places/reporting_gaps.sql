-- uses: report_changes
SELECT uid, previous_date + 1 AS gap_start, report_date - 1 AS gap_end,
       (report_date - previous_date - 1)::INT AS missing_days, confirmed_change AS confirmed_jump
FROM report_changes
WHERE report_date - previous_date > 1
