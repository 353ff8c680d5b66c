"""Epidemic curve analysis: similarity search, clustering, growth curves and waves."""
