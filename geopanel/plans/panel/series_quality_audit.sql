-- uses: series_cells
WITH different AS (
    SELECT 'confirmed' AS feed, country_region FROM (SELECT DISTINCT * FROM confirmed_series)
    UNION ALL SELECT 'deaths', country_region FROM (SELECT DISTINCT * FROM deaths_series)
    UNION ALL SELECT 'recovered', country_region FROM (SELECT DISTINCT * FROM recovered_series)
    UNION ALL SELECT 'agency', country_region FROM (SELECT DISTINCT * FROM agency_series)
), compared AS (
    SELECT *, lag(amount IGNORE NULLS) OVER (
                  PARTITION BY feed, row_id ORDER BY report_date) AS earlier
    FROM series_cells
), counted AS (
    SELECT feed, country, count(DISTINCT row_id) AS n_rows,
           count(*) FILTER (cell IS NULL) AS null_cells,
           count(*) FILTER (cell IS NOT NULL AND amount IS NULL) AS unreadable_cells,
           count(*) FILTER (amount < earlier) AS decreases
    FROM compared
    GROUP BY feed, country
)
SELECT feed, country, n_rows,
       n_rows - (SELECT count(*) FROM different d
                 WHERE d.feed = c.feed AND d.country_region IS NOT DISTINCT FROM c.country
       ) AS repeated_rows,
       null_cells, unreadable_cells, decreases
FROM counted c
