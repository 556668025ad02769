"""Data quality jobs for the raw tables."""
