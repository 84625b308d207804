"""The customer report (one row per customer and month) and change tracking for its incremental refresh."""
