"""Incrementally updated tables: change log, version history, stable ids and merged reports."""
