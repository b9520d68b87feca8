"""Readers and writers of the profiler's inputs and outputs."""
