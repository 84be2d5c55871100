"""Near-duplicate detection on word shingles, using MinHash candidates and exact verification."""
