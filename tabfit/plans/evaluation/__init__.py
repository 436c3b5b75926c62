"""Evaluate and blend external loss estimates."""
