"""Column-level functions: money rounding, text rules, limit parsing and JSON records."""
