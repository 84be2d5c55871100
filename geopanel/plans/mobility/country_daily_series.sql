-- uses: mobility_features
SELECT row_number() OVER (ORDER BY report_date DESC)::INT AS pos, *
FROM mobility_features
WHERE country = 'Veldrith' AND confirmed_change >= 0
