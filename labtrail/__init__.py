"""Spark jobs that compute student features and pass probabilities from lab submission logs."""

__version__ = "0.1.0"
