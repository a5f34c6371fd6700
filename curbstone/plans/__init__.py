"""Whole jobs: each reads the logs from a folder of tables and returns a DataFrame."""
