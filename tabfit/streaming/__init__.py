"""Structured Streaming jobs for the claim feed, settlements and delivered files."""
