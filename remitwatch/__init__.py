"""Fraud scoring of money transfers on Apache Spark."""

__version__ = "0.1.0"
