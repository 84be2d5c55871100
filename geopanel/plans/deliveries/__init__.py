"""Validation and ingestion of versioned CSV files delivered by regional data providers."""
