"""Identity resolution for duplicate accounts missed by the load's exact match on name and email."""
