"""Column expressions: JSON decoding and encoding, money and time helpers."""
