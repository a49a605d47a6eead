"""Readers for the input tables, raw capture lines and previously exported files."""
