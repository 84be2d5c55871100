-- uses: report_changes, mobility_totals
WITH daily AS (
    SELECT place_id AS uid, report_date, sum(total) / count(total) AS mean_total
    FROM mobility_totals
    GROUP BY place_id, report_date
), joined AS (
    SELECT uid, report_date, coalesce(mean_total, 0) AS mobility, confirmed, deaths, recovered,
           confirmed_change AS c, deaths_change AS d, recovered_change AS r
    FROM report_changes LEFT JOIN daily USING (uid, report_date)
)
SELECT uid, report_date, mobility,
       avg(mobility) OVER weekly AS mobility_week, avg(mobility) OVER monthly AS mobility_month,
       coalesce(confirmed, 0) AS confirmed, coalesce(c, 0) AS confirmed_change,
       coalesce(sum(c) OVER weekly, 0)::BIGINT AS confirmed_week,
       coalesce(sum(c) OVER monthly, 0)::BIGINT AS confirmed_month,
       coalesce(deaths, 0) AS deaths, coalesce(d, 0) AS deaths_change,
       coalesce(sum(d) OVER weekly, 0)::BIGINT AS deaths_week,
       coalesce(sum(d) OVER monthly, 0)::BIGINT AS deaths_month,
       coalesce(recovered, 0) AS recovered, coalesce(r, 0) AS recovered_change,
       coalesce(sum(r) OVER weekly, 0)::BIGINT AS recovered_week,
       coalesce(sum(r) OVER monthly, 0)::BIGINT AS recovered_month
FROM joined
WINDOW weekly AS (PARTITION BY uid ORDER BY report_date ROWS 6 PRECEDING),
       monthly AS (PARTITION BY uid ORDER BY report_date ROWS 30 PRECEDING)
