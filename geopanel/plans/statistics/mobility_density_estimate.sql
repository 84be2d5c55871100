-- uses: category_values
WITH samples AS (
    SELECT name, count(*) AS n, 1.06 * stddev_pop(x) * pow(count(*), -0.2) AS h,
           min(x) AS low, max(x) AS high
    FROM category_values
    GROUP BY name
    HAVING low < high
), grid AS (
    SELECT *, low + grid_index * (high - low) / 100 AS point
    FROM (SELECT *, unnest(range(100))::INT AS grid_index FROM samples)
)
SELECT name AS category, grid_index, n, h AS bandwidth, point AS x,
       avg(exp(-pow((point - v.x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM grid JOIN category_values v USING (name)
GROUP BY name, grid_index, n, h, point
