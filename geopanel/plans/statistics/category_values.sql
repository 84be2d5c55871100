-- Every non-null percent change, with its row and the name of its category.
SELECT row_id, replace(header, '_percent_change_from_baseline', '') AS name, x::DOUBLE AS x
FROM (SELECT row_number() OVER () AS row_id, * FROM mobility_report)
UNPIVOT (x FOR header IN (COLUMNS('_percent_change_from_baseline$')))
