"""Column expression helpers that work in both batch and streaming queries."""
