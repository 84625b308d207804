"""Document quality scoring with a factorisation machine."""
