"""Exploratory analysis of the claims data."""
