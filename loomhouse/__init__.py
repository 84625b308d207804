"""PySpark data warehouse, customer report and customer analytics for a handmade-goods marketplace."""

__version__ = "0.1.0"
