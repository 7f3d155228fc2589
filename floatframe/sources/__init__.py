"""Readers and writers for the table store, CSV deliveries and export formats."""
