"""Structured Streaming jobs that incrementally update warehouse tables.

Orders can arrive weeks late and must not be dropped, so watermarks cannot be used to evict state. Unbounded
state is therefore kept in warehouse tables, where it is committed atomically with the results, can be queried,
and is joined through regular batch plans that benefit from Spark's skew handling. The state store is used only
for state whose size is bounded by the number of time windows.
"""
