"""Storage layer: temporary per-run scratch tables and the persistent warehouse."""
