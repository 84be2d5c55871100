-- uses: delivered_fields
SELECT file_id,
       max(whole) FILTER (header = 'uid') AS uid,
       max(field) FILTER (header = 'iso2') AS iso2,
       max(field) FILTER (header = 'iso3') AS iso3,
       max(whole) FILTER (header = 'code3') AS code3,
       max(whole) FILTER (header = 'fips') AS fips,
       max(field) FILTER (header = 'admin2') AS admin2,
       max(field) FILTER (header = 'province_state') AS province_state,
       max(field) FILTER (header = 'country_region') AS country_region,
       max(amount) FILTER (header = 'lat') AS lat,
       max(amount) FILTER (header = 'long_') AS long_,
       max(field) FILTER (header = 'combined_key') AS combined_key,
       max(whole) FILTER (header = 'population') AS population
FROM delivered_fields
WHERE feed = 'lookup' AND is_newest
GROUP BY file_id, line_number
