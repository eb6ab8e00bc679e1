"""Reproducible splitting, sampling and weighting of the labelled customers."""
