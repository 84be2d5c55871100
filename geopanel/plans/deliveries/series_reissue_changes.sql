-- uses: series_csv_ingest
WITH pairs AS (
    SELECT file_id, feed,
           lag(file_id) OVER (
               PARTITION BY feed, file_name ORDER BY received_at, file_id) AS previous_file_id
    FROM feed_files
    QUALIFY previous_file_id IS NOT NULL
), newer AS (
    SELECT p.*, country, report_date, total AS new_total
    FROM pairs p JOIN series_csv_ingest t ON t.file_id = p.file_id
), older AS (
    SELECT p.*, country, report_date, total AS old_total
    FROM pairs p JOIN series_csv_ingest t ON t.file_id = p.previous_file_id
)
SELECT file_id, previous_file_id, feed, country, report_date,
       CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
            ELSE 'revised' END AS change_kind,
       old_total, new_total
FROM newer FULL JOIN older USING (file_id, previous_file_id, feed, country, report_date)
WHERE old_total IS DISTINCT FROM new_total
