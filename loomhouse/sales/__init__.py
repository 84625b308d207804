"""Sales analytics for craftsmen, products and platform revenue."""
