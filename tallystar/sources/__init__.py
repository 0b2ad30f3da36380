"""Readers and writers for CSV, Parquet, GeoJSON, tables with atomic commits, and databases."""
