"""Fraud classifiers: training, persistence, scoring and explainability."""
