-- uses: mobility_features
SELECT country, count(*) AS n, min(confirmed_change) AS min_value,
       max(confirmed_change) AS max_value, stddev_pop(confirmed_change) AS std_dev,
       1.06 * stddev_pop(confirmed_change) * pow(count(*), -0.2) AS bandwidth,
       list(confirmed_change ORDER BY confirmed_change) AS sample_values
FROM mobility_features
WHERE confirmed_change >= 0
GROUP BY country
