"""Column expressions: parsing, ratios, dates and distances, all evaluated in the JVM."""
