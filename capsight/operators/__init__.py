"""DataFrame operators of the profiler, grouped by the data they read."""
