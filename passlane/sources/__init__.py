"""Readers: landed Parquet tables, event and match JSON files, pass exports, HTTP documents."""
