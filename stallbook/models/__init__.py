"""Prediction and clustering models, each with its evaluation metrics."""
