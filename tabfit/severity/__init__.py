"""End-to-end claim severity pipeline: train on labelled claims, report results and score unlabelled claims."""
