"""Production output and utilization metrics for machines and shops."""
