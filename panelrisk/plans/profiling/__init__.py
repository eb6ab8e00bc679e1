"""Data profiling reports for the statement and label tables."""
