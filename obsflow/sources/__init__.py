"""Readers of tables, CSV files and topics."""
