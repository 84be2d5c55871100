-- Every day cell of the four wide feeds, with the number it spells.
WITH cells AS (
    SELECT 'confirmed' AS feed, row_id, province_state, country_region, header, cell
    FROM (SELECT row_number() OVER () AS row_id, * FROM confirmed_series)
    UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_\d+_\d+_\d\d$')))
    UNION ALL
    SELECT 'deaths', row_id, province_state, country_region, header, cell
    FROM (SELECT row_number() OVER () AS row_id, * FROM deaths_series)
    UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_\d+_\d+_\d\d$')))
    UNION ALL
    SELECT 'recovered', row_id, province_state, country_region, header, cell
    FROM (SELECT row_number() OVER () AS row_id, * FROM recovered_series)
    UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_\d+_\d+_\d\d$')))
    UNION ALL
    SELECT 'agency', row_id, province_states, country_region, header, cell
    FROM (SELECT row_number() OVER () AS row_id, * FROM agency_series)
    UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^d_\d+_\d+_\d\d$')))
)
SELECT feed, row_id, province_state, country_region AS country, cell,
       make_date(2000 + split_part(header, '_', 4)::INT, split_part(header, '_', 2)::INT,
                 split_part(header, '_', 3)::INT) AS report_date,
       CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trunc(TRY_CAST(trim(cell) AS DECIMAL(38, 18))) AS BIGINT) END AS amount
FROM cells
