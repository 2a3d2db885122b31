"""Warehouse outputs: CSV exports for reporting tools and the dashboard JSON document."""
