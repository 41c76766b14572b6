"""Readers: landed CSV lines, CSV files, external tables and remote fetches."""
