"""Setup-time analysis beyond the daily report: outlier costs, trends and alternative detection methods."""
