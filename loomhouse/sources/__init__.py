"""Readers for the source system extracts and the star schema."""
