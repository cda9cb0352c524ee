"""Data quality checks that catch problems in incoming data before they affect the dashboard."""
