"""Compare and select models."""
