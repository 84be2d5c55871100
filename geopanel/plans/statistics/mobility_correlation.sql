-- uses: correlation_by_country
SELECT * EXCLUDE (country) FROM correlation_by_country WHERE country = 'Veldrith'
