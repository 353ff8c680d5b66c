"""Column expressions: dates, places, numbers, CSV text and per-series array arithmetic."""
