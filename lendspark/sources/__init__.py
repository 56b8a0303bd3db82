"""Readers and writers for the lender's tables, raw input files, models and report artifacts."""
