"""Readers: catalog tables, wide CSV exports and GeoJSON boundary files."""
