"""Batch reports. Each provides a DataFrame transform and a function that reads a data directory."""
