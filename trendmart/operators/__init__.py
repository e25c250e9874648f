"""Operators: DataFrame-to-DataFrame steps of the raw load, curation, marts and reports."""
