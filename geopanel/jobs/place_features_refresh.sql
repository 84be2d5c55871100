-- uses: place_mobility_features
SELECT uid, report_date, COLUMNS('^(confirmed|deaths)') FROM place_mobility_features
