"""Training, tuning and inference for credit default models."""
