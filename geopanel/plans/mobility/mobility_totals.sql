-- The mobility report with each row's six percent changes added up.
SELECT *, country_region_code AS cc,
       retail_and_recreation_percent_change_from_baseline::BIGINT
       + grocery_and_pharmacy_percent_change_from_baseline
       + parks_percent_change_from_baseline
       + transit_stations_percent_change_from_baseline
       + workplaces_percent_change_from_baseline
       + residential_percent_change_from_baseline AS total
FROM mobility_report
