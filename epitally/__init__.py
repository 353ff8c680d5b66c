"""Spark jobs that turn feeds of cumulative epidemic counts into daily figures."""

__version__ = "0.1.0"
