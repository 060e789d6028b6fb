"""Recommendation models: architectures, weights, scoring and training."""
