"""Structured Streaming versions of the batch jobs, which update their results as files arrive."""
