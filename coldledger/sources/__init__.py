"""Readers for tables, workbooks and CSV files, all with explicit schemas."""
