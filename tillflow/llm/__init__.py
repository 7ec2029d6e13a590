"""Operators that prepare text for language-model training: deduplication,
filtering, redaction, mixing, formatting and web archives."""
