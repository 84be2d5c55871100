"""Domain-agnostic DataFrame operators that take keys and measures as parameters."""
