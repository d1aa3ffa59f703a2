"""Ratings, network analysis and machine learning models."""
