"""Validate, merge, sample and split incoming claims."""
