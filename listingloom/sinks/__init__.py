"""Writers for tables and for the JSON, CSV and Excel exports."""
