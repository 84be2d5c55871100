-- uses: delivered_fields
-- The non-null day cells of the case files.
WITH countries AS (
    SELECT file_id, line_number, first(field ORDER BY field_number) AS country
    FROM delivered_fields
    WHERE header = 'country/region'
    GROUP BY file_id, line_number
)
SELECT file_id, feed, file_name, is_newest, country, whole AS amount,
       try_strptime(regexp_replace(header, '/(\d\d)$', '/20\1'), '%m/%d/%Y')::DATE AS report_date
FROM delivered_fields JOIN countries USING (file_id, line_number)
WHERE feed IN ('confirmed', 'deaths', 'recovered', 'agency')
  AND regexp_full_match(header, '\d\d?/\d\d?/\d\d')
  AND report_date IS NOT NULL AND country IS NOT NULL AND field IS NOT NULL
