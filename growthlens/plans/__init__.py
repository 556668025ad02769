"""Helpers for scalable query plans: lineage truncation, safe joins, skew and row numbering."""
