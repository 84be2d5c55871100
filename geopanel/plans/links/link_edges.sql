SELECT src, dst FROM place_links WHERE src IS NOT NULL AND dst IS NOT NULL
