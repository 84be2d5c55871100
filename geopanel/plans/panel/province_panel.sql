-- uses: series_cells
SELECT country, province_state, report_date,
       (sum(amount) FILTER (feed = 'confirmed'))::BIGINT AS confirmed,
       (sum(amount) FILTER (feed = 'deaths'))::BIGINT AS deaths,
       (sum(amount) FILTER (feed = 'recovered'))::BIGINT AS recovered
FROM series_cells
WHERE feed <> 'agency' AND country IS NOT NULL AND cell IS NOT NULL
GROUP BY country, province_state, report_date
