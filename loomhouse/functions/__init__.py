"""Shared business rules, implemented as column expressions."""
