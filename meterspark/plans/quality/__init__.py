"""Data quality checks that detect and tag unreliable readings."""
