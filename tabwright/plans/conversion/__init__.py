"""Conversion prediction: estimate purchase probabilities from a search-ad impression log."""
