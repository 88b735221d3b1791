"""Fitted models for baselines, forecasting and anomaly detection."""
