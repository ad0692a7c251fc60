"""Keyed DataFrame operators: cleaning, resampling, profiling, features, models."""
