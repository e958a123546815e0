"""Column expressions: JSON decoding and the unit, date and name helpers."""
