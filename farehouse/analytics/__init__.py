"""Read-only reports on demand, routes, revenue, data quality and operations."""
