-- uses: series_cells
SELECT province_state, country, strftime(report_date, '%m/%d/%y') AS day_label, report_date, cell,
       amount AS confirmed
FROM series_cells
WHERE feed = 'confirmed'
