"""Inputs and outputs: raw Parquet and CSV, the Parquet and JDBC warehouse, CSV exports."""
