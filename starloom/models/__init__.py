"""Models trained on warehouse data: segmentation, propensity scoring, recommendations and forecasting."""
