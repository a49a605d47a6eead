"""Column expressions for text, URLs, timestamps, labels, JSON and CSV, plus the per-page HTML parser."""
