SELECT * EXCLUDE (cell), sum(cell)::BIGINT AS total
FROM mobility_report UNPIVOT (cell FOR category IN (COLUMNS('percent_change')))
GROUP BY ALL
