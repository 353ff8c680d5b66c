"""Readers for feeds, downloads and reports, plus the tables and exports written by jobs."""
