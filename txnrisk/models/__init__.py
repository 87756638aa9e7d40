"""Fraud model training, comparison, persistence and scoring."""
