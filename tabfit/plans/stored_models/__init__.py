"""Apply and inspect stored tree models."""
