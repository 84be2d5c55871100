-- uses: country_hops, latest_country_rows
SELECT row_number() OVER (ORDER BY infections_per_1000 DESC NULLS LAST, country)::INT AS pos,
       country, hops, infections_per_1000
FROM country_hops JOIN latest_country_rows USING (country)
WHERE hops <= 2
