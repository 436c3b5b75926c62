"""Process the claim feed as a stream."""
