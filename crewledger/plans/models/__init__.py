"""Forecasts and machine learning models, all trained on Spark."""
