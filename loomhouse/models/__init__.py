"""Models trained on warehouse data. Models with a cutoff date train only on data from before it."""
