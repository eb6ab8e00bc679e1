"""Evaluation of models and blends on their out-of-fold predictions."""
