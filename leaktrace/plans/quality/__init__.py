"""Data quality checks for feed issues that would cause wrong results, duplicate rows or delays in the daily jobs."""
