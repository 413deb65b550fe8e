"""Data quality checks for issues that would fail a load or distort a KPI."""
