"""Build the country-by-day panel from the source feeds and check their data quality."""
