-- uses: current_reports
SELECT row_number() OVER (ORDER BY onset, uid) AS pos, uid, country_region AS country,
       onset AS first_death_date, deaths, (onset - min(onset) OVER ())::INT AS dsfd,
       CASE WHEN country_region IS NOT NULL
            THEN (onset - min(onset) OVER (PARTITION BY country_region))::INT END AS country_dsfd
FROM (
    SELECT uid, min(report_date) AS onset, arg_min(deaths, report_date) AS deaths
    FROM current_reports
    WHERE deaths > 0
    GROUP BY uid
) LEFT JOIN place_lookup USING (uid)
