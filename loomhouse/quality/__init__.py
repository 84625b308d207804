"""Data quality audits of the extracts, the warehouse, and the changes the next load would make."""
