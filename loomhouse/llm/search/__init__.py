"""Graph-based approximate nearest neighbour (ANN) indexing and search."""
