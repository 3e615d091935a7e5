"""Foldwise: preprocessing, model training and evaluation on Spark, with all resamples processed in a single pass."""

__version__ = "0.1.0"
