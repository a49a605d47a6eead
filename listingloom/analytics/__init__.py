"""Crawl health, data quality, history and market reports built from captures and listing records."""
