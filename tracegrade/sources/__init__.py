"""Readers and writers for Parquet tables, CSV deliveries and spreadsheet uploads."""
