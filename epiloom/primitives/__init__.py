"""Domain-agnostic DataFrame operations that stay parallel regardless of data size or skew."""
