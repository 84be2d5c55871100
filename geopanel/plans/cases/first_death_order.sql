-- uses: case_panel_merge
SELECT row_number() OVER (ORDER BY first_death_date, country)::INT AS pos, country,
       first_death_date, deaths, (first_death_date - min(first_death_date) OVER ())::INT AS dsfd
FROM (
    SELECT country, min(report_date) AS first_death_date, arg_min(deaths, report_date) AS deaths
    FROM case_panel_merge
    WHERE deaths > 0
    GROUP BY country
)
