"""Fitted transforms that turn features into model input."""
