"""Fitted distributions, clusters, forecasts and predictions."""
