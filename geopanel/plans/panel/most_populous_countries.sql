-- uses: country_dimension
SELECT row_number() OVER (
           ORDER BY population DESC NULLS LAST, country NULLS FIRST, cc NULLS FIRST)::INT AS pos, *
FROM country_dimension
QUALIFY pos <= 20
