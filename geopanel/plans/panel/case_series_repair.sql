-- uses: series_cells
WITH filled AS (
    SELECT feed, country, row_id, report_date, if(amount >= 0, amount, NULL) AS usable,
           coalesce(last_value(if(amount >= 0, amount, NULL) IGNORE NULLS)
                    OVER (PARTITION BY feed, row_id ORDER BY report_date), 0) AS level
    FROM series_cells
    WHERE feed <> 'agency' AND country IS NOT NULL
), lowered AS (
    SELECT *, min(level) OVER (PARTITION BY feed, row_id ORDER BY report_date DESC) AS repaired
    FROM filled
), totals AS (
    SELECT feed, country, report_date, sum(repaired)::BIGINT AS total,
           count(*) FILTER (usable IS NULL) AS filled_cells,
           count(*) FILTER (repaired < level) AS lowered_cells
    FROM lowered
    GROUP BY ALL
)
SELECT feed, country, report_date, total,
       coalesce(total - lag(total) OVER (PARTITION BY feed, country ORDER BY report_date), 0)
           AS total_change,
       filled_cells, lowered_cells
FROM totals
