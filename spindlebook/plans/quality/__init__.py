"""Data quality issues in the collected data and their impact on reports."""
