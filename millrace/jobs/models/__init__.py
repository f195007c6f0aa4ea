"""Models for segmentation, scoring, inference and forecasting."""
