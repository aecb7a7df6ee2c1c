"""DataFrame-based reports on data quality, demand patterns and forecast errors."""
