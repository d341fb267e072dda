"""Forecasting, scoring and clustering models trained on order and payment history."""
