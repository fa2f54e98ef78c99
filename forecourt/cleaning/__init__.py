"""Parsing and validation of raw listings, with data quality reports."""
