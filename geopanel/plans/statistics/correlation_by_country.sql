-- uses: mobility_features
WITH melted AS (
    UNPIVOT (
        SELECT country, report_date,
               round(COLUMNS('^(confirmed_|deaths_|mobility)')::DOUBLE, 9) + 0
        FROM mobility_features
        WHERE confirmed_change >= 0
    ) ON COLUMNS(* EXCLUDE (country, report_date)) INTO NAME name VALUE x
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY country, name ORDER BY x)
              + (count(*) OVER (PARTITION BY country, name, x) - 1) / 2 AS place
    FROM melted
), entries AS (
    SELECT country, report_date, name, measure, method, if(method = 'pearson', x, place) AS x
    FROM (SELECT *, unnest(['pearson', 'spearman']) AS method
          FROM (SELECT *, unnest(['confirmed', 'deaths']) AS measure FROM ranked))
    WHERE starts_with(name, measure) OR starts_with(name, 'mobility')
)
SELECT country, measure, method, a.name AS col_a, b.name AS col_b,
       CASE WHEN a.name = b.name THEN 1
            WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS coefficient
FROM entries a JOIN entries b USING (country, report_date, measure, method)
GROUP BY country, measure, method, a.name, b.name
