"""Readers for the chain tables and storage for derived tables."""
