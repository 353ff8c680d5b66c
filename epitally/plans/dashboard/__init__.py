"""Dashboard metrics: totals, rates, rankings and comparisons."""
