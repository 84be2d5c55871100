-- uses: delivered_cells
SELECT feed, country, report_date, count(DISTINCT file_id) AS n_files, sum(amount)::BIGINT AS total
FROM delivered_cells
WHERE is_newest
GROUP BY feed, country, report_date
