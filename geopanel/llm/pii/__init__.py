"""PII detection and masking using fixed rules and weak supervision."""
