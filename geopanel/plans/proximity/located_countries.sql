-- uses: latest_country_rows
SELECT country, lat, lon FROM latest_country_rows
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
