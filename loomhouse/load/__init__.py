"""Warehouse load steps: staging, dimension merges, surrogate key lookup and the fact merge."""
