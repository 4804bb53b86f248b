"""Churn model training, comparison and scoring."""
