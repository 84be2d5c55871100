WITH listed AS (
    SELECT 'confirmed' AS feed, country_region AS country FROM confirmed_series
    UNION ALL SELECT 'deaths', country_region FROM deaths_series
    UNION ALL SELECT 'recovered', country_region FROM recovered_series
    UNION ALL SELECT 'agency', country_region FROM agency_series
), known AS (
    SELECT country_region AS name FROM place_lookup
    WHERE province_state IS NULL AND country_region IS NOT NULL
), unmatched AS (
    SELECT feed, country, count(*) AS n_rows FROM listed
    WHERE country IS NOT NULL AND country NOT IN (SELECT name FROM known)
    GROUP BY feed, country
)
SELECT feed, country, n_rows,
       (SELECT min(name) FROM known
        WHERE upper(trim(name, ' ')) = upper(trim(country, ' '))) AS near_match
FROM unmatched
