-- uses: mobility_features
WITH pairs AS (
    SELECT later.country, lag_days, round(earlier.mobility, 9) AS x,
           if(earlier.mobility IS NULL, NULL, later.confirmed_change) AS y
    FROM (SELECT *, unnest(range(31))::INT AS lag_days FROM mobility_features) later
    LEFT JOIN mobility_features earlier
      ON earlier.country = later.country
     AND earlier.report_date = if(later.confirmed_change >= 0, later.report_date - lag_days, NULL)
)
SELECT country, lag_days, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS coefficient
FROM pairs
GROUP BY country, lag_days
