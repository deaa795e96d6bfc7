"""Sentiment analytics for film reviews on Apache Spark: features, classifiers and ensembles."""

__version__ = "0.1.0"
