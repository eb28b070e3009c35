"""Prediction, segmentation, recommendation and model-based matching jobs."""
