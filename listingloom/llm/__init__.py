"""Corpus preparation for LLM training: filtering, deduplication, redaction, token counting and sequence packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated
as empty, IDs may be null or duplicated, each input row produces one output row, and empty input produces empty
output. Reports ignore extra columns; filters and redactions pass them through unchanged, regardless of name.
"""
