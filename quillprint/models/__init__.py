"""Models that predict the author of a review."""
