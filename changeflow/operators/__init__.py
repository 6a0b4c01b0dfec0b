"""Relational operators built from DataFrame plans: merges, incremental reads, shaping,
joins, aggregations and time-series windows."""
