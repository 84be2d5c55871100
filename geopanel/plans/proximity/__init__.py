"""The country proximity graph and the exposure metrics derived from it."""
