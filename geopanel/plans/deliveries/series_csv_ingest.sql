-- uses: delivered_cells
SELECT file_id, feed, file_name, country, report_date, count(*) AS n_cells,
       sum(amount)::BIGINT AS total
FROM delivered_cells
GROUP BY ALL
