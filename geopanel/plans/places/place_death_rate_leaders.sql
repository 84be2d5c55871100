-- uses: place_latest_status
SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY death_rate DESC NULLS LAST, uid)::INT AS pos,
       uid, confirmed, deaths, death_rate
FROM place_latest_status
WHERE country IS NOT NULL AND confirmed > 10000
QUALIFY pos <= 20
