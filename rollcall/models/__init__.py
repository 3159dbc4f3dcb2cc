"""Models for prediction, segmentation, forecasting and anomaly detection."""
