"""Models that impute missing data, each saved with its held-out evaluation score."""
