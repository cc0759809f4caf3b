"""Ingest raw CSV files into typed tables and build feature tables from them."""
