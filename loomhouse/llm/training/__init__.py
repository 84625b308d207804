"""Prepare a cleaned corpus for training: source mixing and sequence packing."""
