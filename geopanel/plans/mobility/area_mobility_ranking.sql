-- uses: mobility_totals
SELECT cc,
       row_number() OVER (
           PARTITION BY cc ORDER BY mobility, sub_region_1, sub_region_2 NULLS FIRST)::INT AS pos,
       sub_region_1, sub_region_2, n_rows, mobility
FROM (
    SELECT cc, sub_region_1, sub_region_2, count(*) AS n_rows, sum(total) / count(*) AS mobility
    FROM mobility_totals
    WHERE cc IS NOT NULL AND sub_region_1 IS NOT NULL AND total IS NOT NULL
    GROUP BY cc, sub_region_1, sub_region_2
)
QUALIFY pos <= 20
