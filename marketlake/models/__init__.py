"""Prediction, segmentation and ranking models trained on the marketplace tables."""
