"""The mobility index and per-country rolling case and mobility features."""
