"""Splitting, feature preparation, MLlib training and evaluation."""
