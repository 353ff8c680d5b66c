"""Geospatial case analysis: grid cells, neighbourhoods and connected outbreak areas."""
