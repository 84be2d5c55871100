-- uses: category_values
WITH melted AS (
    SELECT * FROM category_values QUALIFY count(*) OVER (PARTITION BY row_id) = 6
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY name ORDER BY x)
              + (count(*) OVER (PARTITION BY name, x) - 1) / 2 AS place
    FROM melted
), entries AS (
    SELECT row_id, name, unnest(['pearson', 'spearman']) AS method, unnest([x, place]) AS x
    FROM ranked
)
SELECT method, a.name AS col_a, b.name AS col_b, count(*) AS n,
       CASE WHEN a.name = b.name THEN 1
            WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS coefficient
FROM entries a JOIN entries b USING (row_id, method)
GROUP BY method, a.name, b.name
