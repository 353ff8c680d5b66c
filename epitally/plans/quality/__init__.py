"""Data quality checks for the source files, the feeds and the published panel."""
