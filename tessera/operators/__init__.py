"""Generic DataFrame operators: aggregates and ranking, profiling, data checks, join-side strategy."""
