"""Encode categorical features as numeric values."""
