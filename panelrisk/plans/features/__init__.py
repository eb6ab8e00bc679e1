"""Feature engineering that aggregates statement histories into one row per customer."""
