"""Data quality checks for raw tables, and audits of the resulting errors in curated tables."""
