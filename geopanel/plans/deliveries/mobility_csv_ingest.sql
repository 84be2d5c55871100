-- uses: delivered_fields
SELECT file_id,
       max(field) FILTER (header = 'country_region_code') AS cc,
       max(field) FILTER (header = 'country_region') AS country,
       max(field) FILTER (header = 'sub_region_1') AS sub_region_1,
       max(field) FILTER (header = 'sub_region_2') AS sub_region_2,
       max(TRY_CAST(field AS DATE))
           FILTER (header = 'date' AND regexp_full_match(field, '\d{4}-\d\d-\d\d')) AS report_date,
       max(amount) FILTER (category = 'retail_and_recreation') AS retail_and_recreation,
       max(amount) FILTER (category = 'grocery_and_pharmacy') AS grocery_and_pharmacy,
       max(amount) FILTER (category = 'parks') AS parks,
       max(amount) FILTER (category = 'transit_stations') AS transit_stations,
       max(amount) FILTER (category = 'workplaces') AS workplaces,
       max(amount) FILTER (category = 'residential') AS residential
FROM (
    SELECT *, regexp_extract(header, '^(.+)_percent_change_from_baseline$', 1) AS category
    FROM delivered_fields
)
WHERE feed = 'mobility' AND is_newest
GROUP BY file_id, line_number
