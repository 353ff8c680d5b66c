"""Forecasts and estimates: formula-based baselines and models trained across locations."""
