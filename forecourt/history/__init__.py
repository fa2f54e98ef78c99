"""Listing and price history across batches and over time."""
