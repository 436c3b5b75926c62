"""Train and apply models."""
