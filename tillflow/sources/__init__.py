"""Readers for the order topic, the bronze, silver and gold layers, and input table directories."""
