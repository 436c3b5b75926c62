"""Feature encoding, learners, model selection and stored tree models."""
