-- uses: new_case_samples
WITH grid AS (
    SELECT *, min_value + grid_index * (max_value - min_value) / 100 AS x
    FROM (SELECT *, unnest(range(100))::INT AS grid_index FROM new_case_samples)
    WHERE min_value < max_value
), estimated AS (
    SELECT *, list_avg([exp(-pow((x - v) / bandwidth, 2) / 2) FOR v IN sample_values])
              / (bandwidth * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT country, grid_index, x, if(height < 1e-100, 0, height) AS density FROM estimated
