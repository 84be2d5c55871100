SELECT uid, report_date, report_id, updated_at, confirmed, deaths, recovered
FROM daily_reports
WHERE uid IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uid, report_date ORDER BY updated_at DESC, report_id DESC) = 1
